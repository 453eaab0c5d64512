-- over: build_fact_flights
-- Per origin: flights, flights without weather, coverage percent.
SELECT origin_airport_code, count(*) AS flights,
       count(*) FILTER (WHERE weather_category_id IS NULL) AS without_weather,
       100.0 * (count(*) - count(*) FILTER (WHERE weather_category_id IS NULL)) / count(*) AS coverage_pct
FROM fact GROUP BY origin_airport_code
