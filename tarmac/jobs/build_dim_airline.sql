-- Observed carriers named from their first directory row with a code and a name.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
observed AS (
  SELECT DISTINCT upper(trim(op_unique_carrier, (SELECT w FROM ws))) AS code
  FROM flight_records WHERE op_unique_carrier IS NOT NULL
), named AS (
  SELECT upper(trim(iata_code, (SELECT w FROM ws))) AS code, trim(name, (SELECT w FROM ws)) AS name,
         row_number() OVER (PARTITION BY upper(trim(iata_code, (SELECT w FROM ws))) ORDER BY line_no) AS rn
  FROM airline_directory WHERE iata_code IS NOT NULL AND name IS NOT NULL
)
SELECT o.code AS airline_code, n.name AS airline_name
FROM observed o JOIN named n ON n.code = o.code AND n.rn = 1
WHERE n.name <> '' AND length(o.code) <= 2
