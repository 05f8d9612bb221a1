WITH trips AS (SELECT micros, trip_duration_minutes AS minutes FROM @trips.clean_trips)
SELECT 'zero' AS strategy, count(*) AS trips, min(minutes) AS min_minutes,
    max(minutes) AS max_minutes, avg(minutes) AS mean_minutes, median(minutes) AS median_minutes
FROM trips
UNION ALL
SELECT 'drop', count(*), min(minutes), max(minutes), avg(minutes), median(minutes)
FROM trips
WHERE micros IS NULL OR micros >= 0
