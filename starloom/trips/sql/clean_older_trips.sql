-- The trips of the older layout that pass cleaning, typed.
SELECT * FROM (
    SELECT src_row_id, @time(tpep_pickup_datetime) AS pickup_datetime,
        @time(tpep_dropoff_datetime) AS dropoff_datetime, @code(payment_type) AS payment_type,
        @number(fare_amount) AS fare_amount, @number(trip_distance) AS trip_distance,
        @number(pickup_latitude) AS pickup_latitude, @number(pickup_longitude) AS pickup_longitude,
        @number(dropoff_latitude) AS dropoff_latitude,
        @number(dropoff_longitude) AS dropoff_longitude
    FROM taxi_trips_geo
    WHERE @present(tpep_pickup_datetime) IS NOT NULL
)
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
