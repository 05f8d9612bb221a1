SELECT src_row_id, rule, fare_amount, trip_distance, tpep_pickup_datetime, received_at
FROM @trips.judged_trips
WHERE rule IS NOT NULL
