SELECT row_number() OVER (ORDER BY src_row_id) AS position, src_row_id,
    @present(tpep_pickup_datetime) AS tpep_pickup_datetime,
    @present(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    @present(passenger_count) AS passenger_count, @present(trip_distance) AS trip_distance,
    @present(payment_type) AS payment_type, @present(fare_amount) AS fare_amount
FROM taxi_trips
QUALIFY position <= 1000
