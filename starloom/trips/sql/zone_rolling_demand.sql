WITH daily AS (
    SELECT pulocationid AS pickup_location_id, pickup_date, count(*) AS trips,
        sum(fare_amount) AS fare_sum
    FROM @trips.clean_trips
    WHERE pulocationid IS NOT NULL AND pickup_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(trips) OVER (PARTITION BY pickup_location_id ORDER BY pickup_date
        RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS trips_avg7,
    rank() OVER (PARTITION BY pickup_date ORDER BY trips DESC) AS day_rank
FROM daily
