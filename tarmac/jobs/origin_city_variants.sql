-- Normalized origins spelled with two or more city names, with the first spelling.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
f AS (
  SELECT upper(trim(origin, (SELECT w FROM ws))) AS airport_code, origin_city_name,
         row_number() OVER (PARTITION BY upper(trim(origin, (SELECT w FROM ws)))
                            ORDER BY source_file, row_num) AS rn
  FROM flight_records WHERE origin IS NOT NULL
)
SELECT airport_code, count(DISTINCT origin_city_name) AS variants,
       max(CASE WHEN rn = 1 THEN origin_city_name END) AS first_city, count(*) AS rows
FROM f GROUP BY airport_code HAVING count(DISTINCT origin_city_name) >= 2
