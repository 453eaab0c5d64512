-- over: build_fact_flights
-- Cancellation and delay rates and mean departure delay by departure weather and part of day.
SELECT condition, time_block, count(*) AS flights,
       count(*) FILTER (WHERE cancelled) / count(*) AS cancel_rate,
       count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0) AS delay_rate,
       avg(dep_delay) AS mean_dep_delay
FROM (SELECT CASE WHEN weather_category_id IS NULL OR weather_category_id NOT BETWEEN 0 AND 12 THEN 'unknown'
                  WHEN weather_category_id <= 2 THEN 'benign' ELSE 'adverse' END AS condition,
             time_block, cancelled, is_delayed, dep_delay FROM fact) f
GROUP BY condition, time_block
