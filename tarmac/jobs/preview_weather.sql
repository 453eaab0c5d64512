-- The first five observations in file order.
SELECT line_no, observation_datetime, temperature_2m, precipitation, windspeed_10m,
       weathercode, airport_iata, date, hour
FROM weather_hourly ORDER BY line_no LIMIT 5
