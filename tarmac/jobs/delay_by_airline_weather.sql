-- over: build_fact_flights
-- Flights, total arrival delay and delay rate (two decimals, half up) by airline and weather category.
SELECT f.airline_code, coalesce(n.airline_name, 'Unknown') AS airline_name,
       coalesce(CASE f.weather_category_id WHEN 0 THEN 'Clear' WHEN 1 THEN 'Clear' WHEN 2 THEN 'Fog'
                     WHEN 3 THEN 'Rain' WHEN 4 THEN 'Freezing Rain' WHEN 5 THEN 'Rain'
                     WHEN 6 THEN 'Freezing Rain' WHEN 7 THEN 'Snow' WHEN 8 THEN 'Snow' WHEN 9 THEN 'Rain'
                     WHEN 10 THEN 'Snow' WHEN 11 THEN 'Storm' WHEN 12 THEN 'Storm' END, 'Unknown') AS weather_category,
       count(*) AS flights, coalesce(sum(arr_delay), 0) AS total_arr_delay,
       count(*) FILTER (WHERE is_delayed) AS delayed,
       CAST(round(100.0 * count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0), 2) AS DECIMAL(5, 2))
         AS delay_rate_pct
FROM fact f
LEFT JOIN (SELECT code, name AS airline_name FROM (
             SELECT upper(trim(iata_code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS code, trim(name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS name,
                    row_number() OVER (PARTITION BY upper(trim(iata_code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ORDER BY line_no) AS rn
             FROM airline_directory WHERE iata_code IS NOT NULL AND name IS NOT NULL) d
           WHERE rn = 1 AND name <> '' AND length(code) <= 2) n ON n.code = f.airline_code
GROUP BY 1, 2, 3
