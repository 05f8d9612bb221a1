SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
    fare_amount, trip_distance
FROM @trips.clean_trips
WHERE pickup_datetime IS NOT NULL
