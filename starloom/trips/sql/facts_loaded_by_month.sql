WITH numbered AS (
    SELECT *, date_trunc('month', received_at)::DATE AS batch_month,
        row_number() OVER (ORDER BY date_trunc('month', received_at), src_row_id) AS trip_id
    FROM @trips.clean_trips
), firsts AS (
    SELECT *, min(trip_id) OVER (PARTITION BY hour, day_of_week) AS first_of_time,
        min(trip_id) OVER (PARTITION BY payment_type) AS first_of_payment
    FROM numbered
)
SELECT trip_id, src_row_id, batch_month, dense_rank() OVER (ORDER BY first_of_time) AS time_id,
    dense_rank() OVER (ORDER BY first_of_payment) AS payment_id,
    fare_amount, trip_distance, trip_duration_minutes
FROM firsts
