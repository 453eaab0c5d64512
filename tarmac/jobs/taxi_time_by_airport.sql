-- over: build_fact_flights
-- Mean taxi-out of departures and taxi-in of arrivals per airport.
SELECT airport_code, count(taxi_out) AS n_out, avg(taxi_out) AS mean_taxi_out,
       count(taxi_in) AS n_in, avg(taxi_in) AS mean_taxi_in
FROM (SELECT origin_airport_code AS airport_code, taxi_out, NULL::DOUBLE AS taxi_in FROM fact
      UNION ALL
      SELECT dest_airport_code, NULL::DOUBLE, taxi_in FROM fact) r
GROUP BY airport_code
