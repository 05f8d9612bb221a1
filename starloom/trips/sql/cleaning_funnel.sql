WITH counts AS (
    SELECT count(*) AS n, count(*) FILTER (rule = 'nulls') AS by_nulls,
        count(*) FILTER (rule = 'fare') AS by_fare,
        count(*) FILTER (rule = 'distance') AS by_distance
    FROM @trips.judged_trips
), steps (step, rule, rows_before, rows_removed) AS (
    SELECT 1, 'nulls', n, by_nulls FROM counts
    UNION ALL SELECT 2, 'fare', n - by_nulls, by_fare FROM counts
    UNION ALL SELECT 3, 'distance', n - by_nulls - by_fare, by_distance FROM counts
    UNION ALL SELECT 4, 'total', n, by_nulls + by_fare + by_distance FROM counts
)
SELECT *, rows_before - rows_removed AS rows_after,
    CASE WHEN rows_before > 0 THEN 100 * rows_removed / rows_before ELSE 0 END AS removed_pct
FROM steps
