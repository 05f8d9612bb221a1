WITH trips AS @trips.timed_trips,
events AS (
    SELECT pickup_datetime AS moment, 1 AS change FROM trips
    UNION ALL SELECT dropoff_datetime, -1 FROM trips
), loads AS (
    SELECT *, sum(change) OVER (ORDER BY moment)::BIGINT AS under_way FROM events
)
SELECT moment::DATE AS pickup_date, count(*) AS trips_started, max(under_way) AS peak_load,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM loads
WHERE change = 1
GROUP BY ALL
