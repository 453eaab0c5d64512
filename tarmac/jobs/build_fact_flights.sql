-- The enriched fact: kept flights of accepted files, numbered in file then
-- row order, with the first weather observation of the origin hour.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
t AS (
  SELECT *, trim(fl_date, (SELECT w FROM ws)) AS date_text,
         CAST(floor(coalesce(crs_dep_time, 0) / 100.0) AS INTEGER) AS raw_hour
  FROM flight_records WHERE source_file LIKE '%.csv'
),
p AS (
  SELECT source_file, row_num,
         upper(trim(op_unique_carrier, (SELECT w FROM ws))) AS airline_code,
         upper(trim(origin, (SELECT w FROM ws))) AS origin_code,
         upper(trim(dest, (SELECT w FROM ws))) AS dest_code,
         CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE)
              WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)')
                   THEN CAST(try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS flight_date,
         least(greatest(CASE WHEN raw_hour = 24 THEN 0 ELSE raw_hour END, 0), 23) AS dep_hour,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END AS arr_delay,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE dep_delay END AS dep_delay,
         coalesce(CASE WHEN isnan(carrier_delay) THEN NULL ELSE carrier_delay END, 0.0) AS carrier_delay,
         coalesce(CASE WHEN isnan(weather_delay) THEN NULL ELSE weather_delay END, 0.0) AS weather_delay,
         coalesce(CASE WHEN isnan(nas_delay) THEN NULL ELSE nas_delay END, 0.0) AS nas_delay,
         coalesce(CASE WHEN isnan(security_delay) THEN NULL ELSE security_delay END, 0.0) AS security_delay,
         coalesce(CASE WHEN isnan(late_aircraft_delay) THEN NULL ELSE late_aircraft_delay END, 0.0) AS late_aircraft_delay,
         CASE WHEN isnan(taxi_out) THEN NULL ELSE taxi_out END AS taxi_out,
         CASE WHEN isnan(taxi_in) THEN NULL ELSE taxi_in END AS taxi_in,
         CASE WHEN isnan(crs_elapsed_time) THEN NULL ELSE crs_elapsed_time END AS crs_elapsed_time,
         CASE WHEN isnan(air_time) THEN NULL ELSE air_time END AS air_time,
         CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
         coalesce(CASE WHEN isnan(cancelled) THEN NULL ELSE cancelled END, 0.0) = 1.0 AS cancelled,
         coalesce(CASE WHEN isnan(diverted) THEN NULL ELSE diverted END, 0.0) = 1.0 AS diverted,
         cancellation_code
  FROM t
),
airports AS (
  SELECT code FROM (
    SELECT upper(trim(iata_code, (SELECT w FROM ws))) AS code, latitude_deg, longitude_deg,
           row_number() OVER (PARTITION BY upper(trim(iata_code, (SELECT w FROM ws))) ORDER BY airport_id) AS rn
    FROM airport_directory
    WHERE iso_country IN ('US', 'PR', 'VI', 'MP') AND iata_code IS NOT NULL
      AND trim(iata_code, (SELECT w FROM ws)) <> '') d
  WHERE rn = 1 AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
),
airlines AS (
  SELECT code FROM (
    SELECT upper(trim(iata_code, (SELECT w FROM ws))) AS code, trim(name, (SELECT w FROM ws)) AS name,
           row_number() OVER (PARTITION BY upper(trim(iata_code, (SELECT w FROM ws))) ORDER BY line_no) AS rn
    FROM airline_directory WHERE iata_code IS NOT NULL AND name IS NOT NULL) d
  WHERE rn = 1 AND name <> '' AND length(code) <= 2
),
c AS (
  SELECT p.*,
         coalesce(origin_code IN (SELECT code FROM airports), FALSE)
           AND coalesce(dest_code IN (SELECT code FROM airports), FALSE) AS kept,
         coalesce(airline_code IN (SELECT code FROM airlines), FALSE) AS carrier_known
  FROM p
),
bad_files AS (
  SELECT source_file FROM c GROUP BY source_file
  HAVING count(*) FILTER (WHERE flight_date IS NULL) > 0
      OR count(*) FILTER (WHERE kept AND airline_code IS NOT NULL AND NOT carrier_known) > 0
),
weather AS (
  SELECT * FROM (
    SELECT upper(trim(airport_iata, (SELECT w FROM ws))) AS w_airport, date AS w_date, hour AS w_hour,
           CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
           CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
           CASE WHEN isnan(windspeed_10m) THEN NULL ELSE windspeed_10m END AS windspeed_10m,
           CASE WHEN weathercode IS NULL OR isnan(weathercode) THEN NULL
                ELSE CAST(trunc(weathercode) AS BIGINT) END AS code,
           row_number() OVER (PARTITION BY upper(trim(airport_iata, (SELECT w FROM ws))), date, hour
                              ORDER BY line_no) AS rn
    FROM weather_hourly) x
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY c.source_file, c.row_num) AS BIGINT) AS flight_id,
       airline_code, origin_code AS origin_airport_code, dest_code AS dest_airport_code, flight_date,
       CAST(CASE WHEN code IS NULL OR code > 99 THEN NULL
                 WHEN code = 0 THEN 0 WHEN code <= 3 THEN 1 WHEN code <= 48 THEN 2 WHEN code <= 55 THEN 3
                 WHEN code <= 57 THEN 4 WHEN code <= 65 THEN 5 WHEN code <= 67 THEN 6 WHEN code <= 75 THEN 7
                 WHEN code <= 77 THEN 8 WHEN code <= 82 THEN 9 WHEN code <= 86 THEN 10 WHEN code <= 95 THEN 11
                 ELSE 12 END AS INTEGER) AS weather_category_id,
       arr_delay, dep_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
       taxi_out, taxi_in, arr_delay + crs_elapsed_time - dep_delay AS elapsed_time, crs_elapsed_time,
       air_time, distance, dep_hour,
       CASE WHEN dep_hour <= 5 THEN 'Night' WHEN dep_hour <= 11 THEN 'Morning'
            WHEN dep_hour <= 17 THEN 'Afternoon' ELSE 'Evening' END AS time_block,
       cancelled, trim(cancellation_code, (SELECT w FROM ws)) AS cancellation_code,
       CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
            WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' END AS cancellation_reason,
       diverted,
       CASE WHEN cancelled THEN NULL ELSE coalesce(arr_delay > 15, FALSE) END AS is_delayed,
       CAST(temperature_2m AS DECIMAL(4, 1)) AS temperature_c,
       CAST(precipitation AS DECIMAL(5, 2)) AS precipitation_mm,
       CAST(windspeed_10m AS DECIMAL(5, 2)) AS windspeed_kmh,
       c.source_file
FROM c LEFT JOIN weather ON w_airport = origin_code AND w_date = flight_date AND w_hour = dep_hour
WHERE kept AND c.source_file NOT IN (SELECT source_file FROM bad_files)
