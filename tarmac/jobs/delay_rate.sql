-- over: build_fact_flights
-- Overall delay rate of flights with a delay flag, rounded half up to two decimals.
SELECT count(is_delayed) AS flagged, count(*) FILTER (WHERE is_delayed) AS delayed,
       CAST(round(100.0 * count(*) FILTER (WHERE is_delayed) / nullif(count(is_delayed), 0), 2)
            AS DECIMAL(5, 2)) AS delay_rate_pct
FROM fact
