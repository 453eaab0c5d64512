-- over: build_fact_flights
-- Per directed route: flights, cancellations, mean arrival delay, delay rate, mean distance.
SELECT origin_airport_code, dest_airport_code, count(*) AS flights,
       count(*) FILTER (WHERE cancelled) AS cancelled, avg(arr_delay) AS mean_arr_delay,
       count(*) FILTER (WHERE is_delayed) AS delayed,
       100.0 * count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0) AS delay_rate_pct,
       avg(distance) AS mean_distance
FROM fact GROUP BY origin_airport_code, dest_airport_code
