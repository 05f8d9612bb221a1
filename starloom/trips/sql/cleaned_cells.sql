SELECT src_row_id, tpep_pickup_datetime, @present(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    @number(fare_amount) AS fare_amount, @number(trip_distance) AS trip_distance,
    @present(payment_type) AS payment_type, @present(passenger_count) AS passenger_count,
    pulocationid, dolocationid
FROM @trips.judged_trips
WHERE rule IS NULL
