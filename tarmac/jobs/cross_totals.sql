-- over: build_fact_flights
-- Airline by part of day with every All level.
SELECT airline_code, time_block, grouping(airline_code) = 1 AS all_airlines,
       grouping(time_block) = 1 AS all_blocks, count(*) AS flights,
       coalesce(sum(arr_delay), 0) AS arr_delay_sum, count(*) FILTER (WHERE cancelled) AS cancelled_flights
FROM fact GROUP BY CUBE (airline_code, time_block)
