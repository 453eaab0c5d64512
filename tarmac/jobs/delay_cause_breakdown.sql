-- over: build_fact_flights
-- Delay minutes per airline and cause with each cause's share of the airline's minutes.
SELECT airline_code, cause, minutes,
       CASE WHEN total <> 0 THEN minutes / total END AS share
FROM (SELECT airline_code, sum(carrier_delay) AS carrier, sum(weather_delay) AS weather,
             sum(nas_delay) AS nas, sum(security_delay) AS security,
             sum(late_aircraft_delay) AS late_aircraft,
             sum(carrier_delay) + sum(weather_delay) + sum(nas_delay) + sum(security_delay)
               + sum(late_aircraft_delay) AS total
      FROM fact GROUP BY airline_code) s
UNPIVOT (minutes FOR cause IN (carrier, weather, nas, security, late_aircraft))
