WITH cells AS (
    SELECT src_row_id, received_at, pulocationid, dolocationid,
        @present(tpep_pickup_datetime) AS tpep_pickup_datetime,
        @present(fare_amount) AS fare_amount,
        [@present(cell) FOR cell IN [
            vendorid, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
            store_and_fwd_flag, payment_type, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, total_amount, congestion_surcharge]] AS other_cells
    FROM taxi_trips
)
SELECT min(src_row_id) AS src_row_id, arg_min(received_at, src_row_id) AS received_at,
    tpep_pickup_datetime, fare_amount, count(*) AS copies, max(received_at) AS last_received_at
FROM cells
GROUP BY tpep_pickup_datetime, fare_amount, pulocationid, dolocationid, other_cells
