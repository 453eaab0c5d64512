-- Exact distinct code counts per column, raw and normalized.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w)
SELECT 'flight_records' AS table_name, 'op_unique_carrier' AS column_name,
       count(DISTINCT op_unique_carrier) AS distinct_raw,
       count(DISTINCT upper(trim(op_unique_carrier, (SELECT w FROM ws)))) AS distinct_normalized
FROM flight_records
UNION ALL
SELECT 'flight_records', 'origin', count(DISTINCT origin),
       count(DISTINCT upper(trim(origin, (SELECT w FROM ws)))) FROM flight_records
UNION ALL
SELECT 'flight_records', 'dest', count(DISTINCT dest),
       count(DISTINCT upper(trim(dest, (SELECT w FROM ws)))) FROM flight_records
UNION ALL
SELECT 'weather_hourly', 'airport_iata', count(DISTINCT airport_iata),
       count(DISTINCT upper(trim(airport_iata, (SELECT w FROM ws)))) FROM weather_hourly
