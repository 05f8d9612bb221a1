SELECT pulocationid AS pickup_location_id, is_weekend, hour, count(*) AS trips,
    quantile_cont(speed, 0.25) AS speed_q1, median(speed) AS speed_median,
    quantile_cont(speed, 0.75) AS speed_q3,
    median(fare_amount / trip_distance) AS fare_per_mile_median
FROM (SELECT *, trip_distance / (minutes / 60) AS speed FROM @trips.timed_trips)
GROUP BY ALL
