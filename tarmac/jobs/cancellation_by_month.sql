-- over: build_fact_flights
-- Cancelled flights per year, month and reason, with the share of the month's flights.
SELECT c.year, c.month, c.cancellation_reason, c.cancelled_flights,
       c.cancelled_flights / m.n AS share
FROM (SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
             coalesce(cancellation_reason, 'Unknown') AS cancellation_reason, count(*) AS cancelled_flights
      FROM fact WHERE cancelled GROUP BY 1, 2, 3) c
JOIN (SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
             count(*) AS n
      FROM fact GROUP BY 1, 2) m ON m.year = c.year AND m.month = c.month
