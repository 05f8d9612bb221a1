WITH monthly AS (
    SELECT date_trunc('month', pickup_date)::DATE AS month, pulocationid, dolocationid,
        count(*) AS trips, sum(fare_amount) AS fare_sum
    FROM @trips.clean_trips
    WHERE pickup_date IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT m.month,
    (row_number() OVER (PARTITION BY m.month
        ORDER BY m.trips DESC, m.pulocationid, m.dolocationid))::INT AS position,
    m.pulocationid, m.dolocationid, m.trips, m.fare_sum,
    m.trips / sum(m.trips) OVER (PARTITION BY m.month) AS share,
    coalesce(earlier.trips, 0) AS previous_trips
FROM monthly m
LEFT JOIN monthly earlier ON earlier.month = m.month - INTERVAL 1 MONTH
    AND earlier.pulocationid = m.pulocationid AND earlier.dolocationid = m.dolocationid
QUALIFY position <= 10
