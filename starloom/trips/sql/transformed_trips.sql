SELECT * EXCLUDE (received_at, micros, hour, day_of_week, is_weekend, pickup_date)
    RENAME (pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id)
FROM @trips.clean_trips
