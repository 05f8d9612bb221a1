SELECT payment_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM @trips.clean_trips
GROUP BY payment_type
