-- over: build_fact_flights
-- Per route with at least 20 flagged flights in each condition: delay rate under
-- adverse (categories 3-12) and benign (0-2) origin weather and the difference.
SELECT origin_airport_code, dest_airport_code, adverse_flagged,
       100.0 * adverse_delayed / adverse_flagged AS adverse_delay_rate_pct, benign_flagged,
       100.0 * benign_delayed / benign_flagged AS benign_delay_rate_pct,
       100.0 * adverse_delayed / adverse_flagged - 100.0 * benign_delayed / benign_flagged AS difference_pct
FROM (SELECT origin_airport_code, dest_airport_code,
             count(is_delayed) FILTER (WHERE weather_category_id BETWEEN 3 AND 12) AS adverse_flagged,
             count(*) FILTER (WHERE is_delayed AND weather_category_id BETWEEN 3 AND 12) AS adverse_delayed,
             count(is_delayed) FILTER (WHERE weather_category_id BETWEEN 0 AND 2) AS benign_flagged,
             count(*) FILTER (WHERE is_delayed AND weather_category_id BETWEEN 0 AND 2) AS benign_delayed
      FROM fact WHERE weather_category_id BETWEEN 0 AND 12
      GROUP BY origin_airport_code, dest_airport_code) r
WHERE adverse_flagged >= 20 AND benign_flagged >= 20
