-- over: build_fact_flights
-- Delays on US holidays, weekends and ordinary weekdays.
SELECT is_us_holiday, is_weekend, count(*) AS flights, count(is_delayed) AS flagged,
       count(*) FILTER (WHERE is_delayed) AS delayed,
       100.0 * count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0) AS delay_rate_pct,
       avg(arr_delay) AS mean_arr_delay
FROM (SELECT is_delayed, arr_delay, isodow(d) IN (6, 7) AS is_weekend,
             (((month(d) = 1 AND day(d) = 1) OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021) OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25))
          OR (isodow(d) = 5 AND ((month((d + 1)) = 1 AND day((d + 1)) = 1) OR (month((d + 1)) = 6 AND day((d + 1)) = 19 AND year((d + 1)) >= 2021) OR (month((d + 1)) = 7 AND day((d + 1)) = 4) OR (month((d + 1)) = 11 AND day((d + 1)) = 11) OR (month((d + 1)) = 12 AND day((d + 1)) = 25)))
          OR (isodow(d) = 1 AND ((month((d - 1)) = 1 AND day((d - 1)) = 1) OR (month((d - 1)) = 6 AND day((d - 1)) = 19 AND year((d - 1)) >= 2021) OR (month((d - 1)) = 7 AND day((d - 1)) = 4) OR (month((d - 1)) = 11 AND day((d - 1)) = 11) OR (month((d - 1)) = 12 AND day((d - 1)) = 25)))
          OR (month(d) IN (1, 2) AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21)
          OR (month(d) = 5 AND isodow(d) = 1 AND day(d) >= 25)
          OR (month(d) = 9 AND isodow(d) = 1 AND day(d) <= 7)
          OR (month(d) = 10 AND isodow(d) = 1 AND day(d) BETWEEN 8 AND 14)
          OR (month(d) = 11 AND isodow(d) = 4 AND day(d) BETWEEN 22 AND 28)) AS is_us_holiday
      FROM (SELECT flight_date AS d, is_delayed, arr_delay FROM fact) f) g
GROUP BY is_us_holiday, is_weekend
