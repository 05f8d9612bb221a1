-- The raw trips with the first cleaning rule that each fails.
SELECT *,
    CASE
        WHEN @present(fare_amount) IS NULL OR @present(trip_distance) IS NULL
            OR @present(tpep_pickup_datetime) IS NULL THEN 'nulls'
        WHEN NOT coalesce(@number(fare_amount) > 0 AND @number(fare_amount) < 500, false)
            THEN 'fare'
        WHEN NOT coalesce(@number(trip_distance) > 0 AND @number(trip_distance) < 100, false)
            THEN 'distance'
    END AS rule
FROM taxi_trips
