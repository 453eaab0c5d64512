-- over: build_fact_flights
-- Totals per weather category with flights lacking weather under Unknown, plus All.
SELECT CASE WHEN grouping(member) = 1 THEN 'All' ELSE member END AS weather_category,
       grouping(member) = 1 AS is_total, count(*) AS flights,
       coalesce(sum(arr_delay), 0) AS arr_delay_sum, count(*) FILTER (WHERE is_delayed) AS delayed
FROM (SELECT coalesce(CASE weather_category_id WHEN 0 THEN 'Clear' WHEN 1 THEN 'Clear' WHEN 2 THEN 'Fog'
                          WHEN 3 THEN 'Rain' WHEN 4 THEN 'Freezing Rain' WHEN 5 THEN 'Rain'
                          WHEN 6 THEN 'Freezing Rain' WHEN 7 THEN 'Snow' WHEN 8 THEN 'Snow' WHEN 9 THEN 'Rain'
                          WHEN 10 THEN 'Snow' WHEN 11 THEN 'Storm' WHEN 12 THEN 'Storm' END, 'Unknown') AS member,
             arr_delay, is_delayed FROM fact) f
GROUP BY ROLLUP (member)
