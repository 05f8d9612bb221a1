SELECT * EXCLUDE (dropoff_datetime, payment_type)
FROM @trips.clean_older_trips
WHERE pickup_latitude BETWEEN 40.4 AND 41.0 AND dropoff_latitude BETWEEN 40.4 AND 41.0
    AND pickup_longitude BETWEEN -74.3 AND -73.5 AND dropoff_longitude BETWEEN -74.3 AND -73.5
