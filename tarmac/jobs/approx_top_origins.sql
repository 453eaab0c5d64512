-- over: build_fact_flights
-- Origins with at least one percent of all fact flights, with their (exact) counts.
SELECT origin_airport_code, est_flights
FROM (SELECT origin_airport_code, count(*) AS est_flights, sum(count(*)) OVER () AS n
      FROM fact GROUP BY origin_airport_code) c
WHERE est_flights >= 0.01 * n
