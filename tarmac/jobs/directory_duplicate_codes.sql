-- Codes repeated within a directory after normalization.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
d AS (
  SELECT 'airline' AS directory, upper(trim(iata_code, (SELECT w FROM ws))) AS code, name, line_no AS line
  FROM airline_directory
  UNION ALL
  SELECT 'airport', upper(trim(iata_code, (SELECT w FROM ws))), name, airport_id
  FROM airport_directory WHERE iso_country IN ('US', 'PR', 'VI', 'MP')
)
SELECT directory, code, count(*) AS rows, count(DISTINCT name) AS distinct_names,
       min(line) AS first_line
FROM d WHERE code IS NOT NULL AND code <> ''
GROUP BY directory, code HAVING count(*) > 1
