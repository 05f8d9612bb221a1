WITH flows AS (
    SELECT coalesce(@present(origin.district), 'Unknown') AS pickup_district,
        coalesce(@present(destination.district), 'Unknown') AS dropoff_district, trips.*
    FROM @trips.clean_trips trips
    LEFT JOIN taxi_zones origin ON origin.location_id = pulocationid
    LEFT JOIN taxi_zones destination ON destination.location_id = dolocationid
)
SELECT pickup_district, dropoff_district, count(*) AS trips, sum(fare_amount) AS fare_sum,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_district) AS outbound_share,
    100 * sum(tip_amount) FILTER (payment_type = '1') / sum(fare_amount) FILTER (payment_type = '1')
        AS card_tip_pct
FROM flows
GROUP BY pickup_district, dropoff_district
