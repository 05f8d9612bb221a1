SELECT trip_id, hour, day_of_week, is_weekend, payment_type, fare_amount, trip_distance,
    trip_duration_minutes, CASE WHEN isfinite(speed_mph) THEN speed_mph END AS speed_mph,
    fare_per_mile, passenger_count
FROM @trips.facts_with_members
