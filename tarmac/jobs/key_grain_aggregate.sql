-- over: build_fact_flights
-- All measures summed at the grain of the five dimension keys.
SELECT airline_code, origin_airport_code, dest_airport_code, flight_date, weather_category_id,
       count(*) AS flights,
       coalesce(sum(arr_delay), 0) AS arr_delay, coalesce(sum(dep_delay), 0) AS dep_delay,
       coalesce(sum(carrier_delay), 0) AS carrier_delay, coalesce(sum(weather_delay), 0) AS weather_delay,
       coalesce(sum(nas_delay), 0) AS nas_delay, coalesce(sum(security_delay), 0) AS security_delay,
       coalesce(sum(late_aircraft_delay), 0) AS late_aircraft_delay,
       coalesce(sum(taxi_out), 0) AS taxi_out, coalesce(sum(taxi_in), 0) AS taxi_in,
       coalesce(sum(elapsed_time), 0) AS elapsed_time, coalesce(sum(crs_elapsed_time), 0) AS crs_elapsed_time,
       coalesce(sum(air_time), 0) AS air_time, coalesce(sum(distance), 0) AS distance,
       CAST(coalesce(sum(temperature_c), 0) AS DECIMAL(14, 1)) AS temperature_c,
       CAST(coalesce(sum(precipitation_mm), 0) AS DECIMAL(15, 2)) AS precipitation_mm,
       CAST(coalesce(sum(windspeed_kmh), 0) AS DECIMAL(15, 2)) AS windspeed_kmh
FROM fact
GROUP BY airline_code, origin_airport_code, dest_airport_code, flight_date, weather_category_id
