-- The lowest-line_no observation per normalized airport, date and hour.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
k AS (
  SELECT upper(trim(airport_iata, (SELECT w FROM ws))) AS airport_iata, date, hour,
         observation_datetime, temperature_2m, precipitation, windspeed_10m, weathercode, line_no,
         row_number() OVER (PARTITION BY upper(trim(airport_iata, (SELECT w FROM ws))), date, hour
                            ORDER BY line_no) AS rn
  FROM weather_hourly
)
SELECT airport_iata, date, hour, observation_datetime, temperature_2m, precipitation,
       windspeed_10m, weathercode, line_no
FROM k WHERE rn = 1
