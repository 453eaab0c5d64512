-- over: build_fact_flights
-- Month, quarter, year subtotals and the grand total.
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, count(*) AS flights, coalesce(sum(arr_delay), 0) AS arr_delay_sum,
       count(*) FILTER (WHERE is_delayed) AS delayed, count(is_delayed) AS flagged
FROM (SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(quarter(flight_date) AS INTEGER) AS quarter,
             CAST(month(flight_date) AS INTEGER) AS month, arr_delay, is_delayed FROM fact) f
GROUP BY ROLLUP (year, quarter, month)
