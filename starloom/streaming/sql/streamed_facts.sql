-- The stored facts without their two ids, which depend on the batching.
SELECT src_row_id, hour, day_of_week, payment_type, fare_amount, trip_distance,
    trip_duration_minutes, speed_mph, fare_per_mile
FROM @trips.facts_with_members
