-- over: build_fact_flights
-- The ten routes with the highest delay rate among routes with at least 50 flagged flights.
SELECT CAST(row_number() OVER (ORDER BY delay_rate_pct DESC, origin_airport_code, dest_airport_code) AS INTEGER) AS rank,
       origin_airport_code, dest_airport_code, flagged, delayed, delay_rate_pct
FROM (SELECT origin_airport_code, dest_airport_code, count(is_delayed) AS flagged,
             count(*) FILTER (WHERE is_delayed) AS delayed,
             100.0 * count(*) FILTER (WHERE is_delayed) / count(is_delayed) AS delay_rate_pct
      FROM fact GROUP BY origin_airport_code, dest_airport_code
      HAVING count(is_delayed) >= 50) r
ORDER BY rank LIMIT 10
