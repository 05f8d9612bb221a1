WITH counts AS (
    SELECT count(*) AS input_rows, count(*) FILTER (micros IS NULL) AS null_duration_rows,
        count(*) FILTER (micros < 0) AS negative_duration_rows,
        count(*) FILTER (micros > 14400000000) AS excessive_duration_rows
    FROM @trips.clean_trips
), strategies AS (
    SELECT 'zero' AS strategy, *, 0::BIGINT AS rows_removed FROM counts
    UNION ALL SELECT 'drop', *, negative_duration_rows FROM counts
)
SELECT *, input_rows - rows_removed AS final_rows,
    CASE WHEN input_rows > 0 THEN round(100 * final_rows / input_rows, 2) ELSE 0 END
        AS retention_pct
FROM strategies
