WITH fenced AS (
    SELECT src_row_id, pulocationid, dolocationid, fare_amount,
        quantile_cont(fare_amount, 0.25) OVER route AS q1,
        quantile_cont(fare_amount, 0.75) OVER route AS q3, count(*) OVER route AS route_trips
    FROM @trips.clean_trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
)
SELECT *,
    CASE WHEN q1 - fare_amount > 1.5 * (q3 - q1) + 1e-9 THEN 'low'
        WHEN fare_amount - q3 > 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM fenced
WHERE side IS NOT NULL
