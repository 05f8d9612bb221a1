SELECT received_at::DATE AS received_date, @present(vendorid) AS vendor_id, count(*) AS rows_in,
    count(*) FILTER (rule = 'nulls') AS removed_nulls,
    count(*) FILTER (rule = 'fare') AS removed_fare,
    count(*) FILTER (rule = 'distance') AS removed_distance,
    count(*) FILTER (rule IS NULL) AS rows_kept, 10 * count(rule) > count(*) AS alert
FROM @trips.judged_trips
GROUP BY 1, 2
