-- over: build_fact_flights
-- Monthly delay rate per airline and its change from the previous month of the same year.
SELECT m.airline_code, m.year, m.month, m.flights, m.delay_rate_pct,
       p.delay_rate_pct AS prev_delay_rate_pct, m.delay_rate_pct - p.delay_rate_pct AS change_pct
FROM (SELECT airline_code, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
             count(*) AS flights,
             100.0 * count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0) AS delay_rate_pct
      FROM fact WHERE airline_code IS NOT NULL GROUP BY 1, 2, 3) m
LEFT JOIN (SELECT airline_code, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
                  100.0 * count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0) AS delay_rate_pct
           FROM fact WHERE airline_code IS NOT NULL GROUP BY 1, 2, 3) p
  ON p.airline_code = m.airline_code AND p.year = m.year AND p.month = m.month - 1
