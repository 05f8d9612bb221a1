WITH sizes (table_name, header, row_count) AS (
    SELECT 'dim_time', 'time_id,hour,day_of_week,is_weekend', count(*) FROM @trips.dim_time
    UNION ALL
    SELECT 'dim_payment', 'payment_id,payment_type', count(*) FROM @trips.dim_payment
    UNION ALL
    SELECT 'fact_trips', 'trip_id,time_id,payment_id,fare_amount,trip_distance,'
        || 'trip_duration_minutes,speed_mph,fare_per_mile,passenger_count', count(*)
    FROM @trips.clean_trips
)
SELECT *, row_count AS distinct_ids, 1::BIGINT AS min_id, row_count AS max_id FROM sizes
