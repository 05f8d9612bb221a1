SELECT grouping(day_of_week, hour, payment_type)::INT AS level, day_of_week, hour, payment_type,
    count(*) AS trips, sum(fare_amount) AS fare_sum, sum(trip_distance) AS distance_sum,
    avg(trip_duration_minutes) AS avg_duration_minutes,
    avg(trip_distance / (nullif(trip_duration_minutes, 0) / 60)) AS avg_speed_mph
FROM @trips.clean_trips
GROUP BY CUBE (day_of_week, hour, payment_type)
HAVING count(*) > 0
