SELECT *,
    (value - min(value) OVER yearly) / nullif(max(value) OVER yearly - min(value) OVER yearly, 0)
        AS normalized,
    (value - min(value) OVER pooled) / nullif(max(value) OVER pooled - min(value) OVER pooled, 0)
        AS normalized_all_years
FROM @happiness.metric_values
WINDOW yearly AS (PARTITION BY year, metric), pooled AS (PARTITION BY metric)
