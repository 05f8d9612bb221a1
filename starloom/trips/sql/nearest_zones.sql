WITH ends AS (
    SELECT src_row_id, 'pickup' AS side, @number(pickup_latitude) AS latitude,
        @number(pickup_longitude) AS longitude
    FROM taxi_trips_geo
    UNION ALL
    SELECT src_row_id, 'dropoff', @number(dropoff_latitude), @number(dropoff_longitude)
    FROM taxi_trips_geo
), tied AS (
    SELECT src_row_id, side, location_id,
        sqrt(pow(69 * (latitude - center_latitude), 2)
            + pow(52.4 * (longitude - center_longitude), 2)) AS miles
    FROM ends
    LEFT JOIN taxi_zones ON isfinite(center_latitude) AND isfinite(center_longitude)
        AND latitude BETWEEN 40.4 AND 41.0 AND longitude BETWEEN -74.3 AND -73.5
    QUALIFY miles IS NULL OR miles <= min(miles) OVER (PARTITION BY src_row_id, side) + 1e-9
)
SELECT src_row_id,
    min(location_id) FILTER (side = 'pickup') AS pickup_location_id,
    arg_min(miles, location_id) FILTER (side = 'pickup') AS pickup_miles,
    min(location_id) FILTER (side = 'dropoff') AS dropoff_location_id,
    arg_min(miles, location_id) FILTER (side = 'dropoff') AS dropoff_miles
FROM tied
GROUP BY src_row_id
