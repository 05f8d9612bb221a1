-- The fact rows beside the values of their members.
WITH firsts AS (
    SELECT *, @number(passenger_count) AS passengers,
        min(src_row_id) OVER (PARTITION BY hour, day_of_week) AS first_of_time,
        min(src_row_id) OVER (PARTITION BY payment_type) AS first_of_payment
    FROM @trips.clean_trips
)
SELECT src_row_id, hour, day_of_week, is_weekend, payment_type,
    row_number() OVER (ORDER BY src_row_id) AS trip_id,
    dense_rank() OVER (ORDER BY first_of_time) AS time_id,
    dense_rank() OVER (ORDER BY first_of_payment) AS payment_id,
    fare_amount, trip_distance, trip_duration_minutes,
    CASE WHEN trip_duration_minutes = 0 THEN 'inf'::DOUBLE
        ELSE trip_distance / (trip_duration_minutes / 60) END AS speed_mph,
    fare_amount / trip_distance AS fare_per_mile,
    CASE WHEN passengers = floor(passengers) THEN try_cast(passengers AS BIGINT) END
        AS passenger_count
FROM firsts
