-- The added row without an id counts nowhere, but gives every column a result row.
WITH cells AS (
    SELECT src_row_id, column_name, @present(cell) AS text,
        CASE WHEN column_name LIKE 'tpep%' THEN @time(cell) IS NOT NULL
            ELSE @number(cell) IS NOT NULL END AS is_valid
    FROM (
        SELECT * FROM @trips.judged_trips WHERE rule IS NULL
        UNION ALL BY NAME SELECT NULL AS src_row_id
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge))
)
SELECT column_name, count(src_row_id) FILTER (text IS NULL) AS missing_cells,
    count(text) FILTER (NOT is_valid) AS failed_cells, count(*) FILTER (is_valid) AS valid_cells,
    arg_min(text, src_row_id) FILTER (text IS NOT NULL AND NOT is_valid) AS first_failed_value
FROM cells
GROUP BY column_name
