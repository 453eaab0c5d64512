-- Earliest, latest and number of distinct parsed flight dates and weather dates.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
t AS (SELECT trim(fl_date, (SELECT w FROM ws)) AS s FROM flight_records),
p AS (
  SELECT CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(s, '%m/%d/%Y') AS DATE)
              WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)')
                   THEN CAST(try_strptime(s, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS d
  FROM t
)
SELECT 'flights' AS source, min(d) AS min_date, max(d) AS max_date, count(DISTINCT d) AS distinct_dates FROM p
UNION ALL
SELECT 'weather', min(date), max(date), count(DISTINCT date) FROM weather_hourly
