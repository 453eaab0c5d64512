-- WMO code truncated toward zero, then mapped to the category id the fact assigns.
WITH t AS (
  SELECT line_no, weathercode,
         CASE WHEN weathercode IS NULL OR isnan(weathercode) THEN NULL
              ELSE CAST(trunc(weathercode) AS BIGINT) END AS c
  FROM weather_hourly
)
SELECT line_no, weathercode,
       CAST(CASE WHEN c IS NULL OR c > 99 THEN NULL
                 WHEN c = 0 THEN 0 WHEN c <= 3 THEN 1 WHEN c <= 48 THEN 2 WHEN c <= 55 THEN 3
                 WHEN c <= 57 THEN 4 WHEN c <= 65 THEN 5 WHEN c <= 67 THEN 6 WHEN c <= 75 THEN 7
                 WHEN c <= 77 THEN 8 WHEN c <= 82 THEN 9 WHEN c <= 86 THEN 10 WHEN c <= 95 THEN 11
                 ELSE 12 END AS INTEGER) AS weather_category_id
FROM t
