WITH gaps AS (
    SELECT vendor_id, date_trunc('month', pickup_date)::DATE AS month,
        total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
            + improvement_surcharge + congestion_surcharge) AS gap
    FROM @trips.clean_trips
)
SELECT vendor_id, month, count(*) AS trips,
    count(*) FILTER (gap > 0.005) AS over_trips,
    coalesce(sum(gap) FILTER (gap > 0.005), 0) AS over_amount,
    count(*) FILTER (gap < -0.005) AS under_trips,
    coalesce(sum(-gap) FILTER (gap < -0.005), 0) AS under_amount
FROM gaps
GROUP BY vendor_id, month
