SELECT date_trunc('hour', pickup_datetime) AS hour_start, pulocationid AS pickup_location_id,
    count(*) AS trips, sum(fare_amount) AS fare_sum, sum(trip_distance) AS distance_sum
FROM @trips.clean_trips
WHERE pickup_datetime BETWEEN received_at - INTERVAL 72 HOURS AND received_at
GROUP BY ALL
