SELECT pulocationid, dolocationid, count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM @trips.clean_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY estimated_trips >= 15e-4 * total_trips
