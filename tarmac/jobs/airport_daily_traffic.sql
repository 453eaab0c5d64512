-- over: build_fact_flights
-- Departures, arrivals and cancelled departures per airport and day.
SELECT airport_code, flight_date, count(*) FILTER (WHERE is_dep) AS departures,
       count(*) FILTER (WHERE NOT is_dep) AS arrivals,
       count(*) FILTER (WHERE is_dep AND cancelled) AS cancelled_departures
FROM (SELECT origin_airport_code AS airport_code, flight_date, cancelled, TRUE AS is_dep FROM fact
      UNION ALL
      SELECT dest_airport_code, flight_date, cancelled, FALSE FROM fact) r
GROUP BY airport_code, flight_date
