-- over: build_fact_flights
-- Share of fact flights with a weather category.
SELECT count(*) AS fact_rows, count(weather_category_id) AS with_weather,
       100.0 * count(weather_category_id) / nullif(count(*), 0) AS coverage_pct
FROM fact
