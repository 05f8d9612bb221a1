WITH fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER yearly AS q1,
        quantile_cont(value, 0.75) OVER yearly AS q3
    FROM @happiness.metric_values
    WINDOW yearly AS (PARTITION BY year, metric)
)
SELECT *,
    CASE WHEN q1 - value > 1.5 * (q3 - q1) + 1e-9 THEN 'low'
        WHEN value - q3 > 1.5 * (q3 - q1) + 1e-9 THEN 'high' ELSE 'inside' END AS verdict
FROM fenced
