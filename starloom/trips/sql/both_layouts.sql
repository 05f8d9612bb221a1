SELECT 'zones' AS layout, src_row_id, pickup_datetime, payment_type, trip_duration_minutes,
    fare_amount, trip_distance, congestion_surcharge, pulocationid AS pickup_location_id,
    NULL::DOUBLE AS pickup_latitude, NULL::DOUBLE AS pickup_longitude
FROM @trips.clean_trips
UNION ALL
SELECT 'geo', src_row_id, pickup_datetime, payment_type,
    round_even(least(greatest(coalesce(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime), 0),
        0), 14400000000) / 6000, 0) / 1e4,
    fare_amount, trip_distance, NULL, NULL, pickup_latitude, pickup_longitude
FROM @trips.clean_older_trips
