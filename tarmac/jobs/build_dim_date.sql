-- One row per parsed flight date with calendar attributes and the US
-- federal holiday flag (fixed dates with observed Friday/Monday, weekday rules).
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
t AS (SELECT trim(fl_date, (SELECT w FROM ws)) AS s FROM flight_records WHERE source_file LIKE '%.csv'),
p AS (
  SELECT DISTINCT
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(s, '%m/%d/%Y') AS DATE)
              WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)')
                   THEN CAST(try_strptime(s, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS d
  FROM t
)
SELECT d AS flight_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, dayname(d) AS day_of_week, isodow(d) IN (6, 7) AS is_weekend,
       (((month(d) = 1 AND day(d) = 1) OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021) OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25))
          OR (isodow(d) = 5 AND ((month((d + 1)) = 1 AND day((d + 1)) = 1) OR (month((d + 1)) = 6 AND day((d + 1)) = 19 AND year((d + 1)) >= 2021) OR (month((d + 1)) = 7 AND day((d + 1)) = 4) OR (month((d + 1)) = 11 AND day((d + 1)) = 11) OR (month((d + 1)) = 12 AND day((d + 1)) = 25)))
          OR (isodow(d) = 1 AND ((month((d - 1)) = 1 AND day((d - 1)) = 1) OR (month((d - 1)) = 6 AND day((d - 1)) = 19 AND year((d - 1)) >= 2021) OR (month((d - 1)) = 7 AND day((d - 1)) = 4) OR (month((d - 1)) = 11 AND day((d - 1)) = 11) OR (month((d - 1)) = 12 AND day((d - 1)) = 25)))
          OR (month(d) IN (1, 2) AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21)
          OR (month(d) = 5 AND isodow(d) = 1 AND day(d) >= 25)
          OR (month(d) = 9 AND isodow(d) = 1 AND day(d) <= 7)
          OR (month(d) = 10 AND isodow(d) = 1 AND day(d) BETWEEN 8 AND 14)
          OR (month(d) = 11 AND isodow(d) = 4 AND day(d) BETWEEN 22 AND 28)) AS is_us_holiday
FROM p WHERE d IS NOT NULL
