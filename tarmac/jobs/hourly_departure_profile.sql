-- over: build_fact_flights
-- Flights, mean departure delay and delay rate by scheduled hour.
SELECT dep_hour, count(*) AS flights, avg(dep_delay) AS mean_dep_delay,
       100.0 * count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0) AS delay_rate_pct
FROM fact GROUP BY dep_hour
