-- over: build_fact_flights
-- Departures per origin and scheduled hour, their share of the airport's departures, and delay rate.
SELECT origin_airport_code, dep_hour, count(*) AS departures,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_airport_code) AS share_of_airport,
       100.0 * count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0) AS delay_rate_pct,
       avg(dep_delay) AS mean_dep_delay
FROM fact GROUP BY origin_airport_code, dep_hour
