WITH dates AS (
    SELECT pickup_date, count(*) FILTER (received_at < TIMESTAMP '2024-04-01') AS initial_trips,
        count(*) FILTER (received_at >= TIMESTAMP '2024-04-01') AS added_trips,
        count(*) AS trips, sum(fare_amount) AS fare_sum
    FROM @trips.clean_trips
    GROUP BY pickup_date
)
SELECT pickup_date,
    CASE WHEN added_trips = 0 THEN 'untouched' WHEN initial_trips = 0 THEN 'new'
        ELSE 'refreshed' END AS status,
    initial_trips, added_trips, trips, fare_sum
FROM dates
