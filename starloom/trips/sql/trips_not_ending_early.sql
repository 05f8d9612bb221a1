SELECT src_row_id, pickup_datetime, dropoff_datetime, trip_duration_minutes, fare_amount,
    trip_distance, payment_type
FROM @trips.clean_trips
WHERE micros IS NULL OR micros >= 0
