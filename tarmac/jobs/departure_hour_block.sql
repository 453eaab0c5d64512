-- Scheduled departure hour (NULL as 0, 24 as 0, clamped to 0-23) and part of day.
WITH h AS (
  SELECT source_file, row_num,
         CAST(floor(coalesce(crs_dep_time, 0) / 100.0) AS INTEGER) AS raw_hour
  FROM flight_records
), c AS (
  SELECT source_file, row_num,
         least(greatest(CASE WHEN raw_hour = 24 THEN 0 ELSE raw_hour END, 0), 23) AS dep_hour
  FROM h
)
SELECT source_file, row_num, dep_hour,
       CASE WHEN dep_hour <= 5 THEN 'Night' WHEN dep_hour <= 11 THEN 'Morning'
            WHEN dep_hour <= 17 THEN 'Afternoon' ELSE 'Evening' END AS time_block
FROM c
