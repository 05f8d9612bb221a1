-- The trips that pass cleaning, transformed, with the parts of their pickup time.
WITH typed AS (
    SELECT src_row_id, @present(vendorid) AS vendor_id,
        @time(tpep_pickup_datetime) AS pickup_datetime,
        @time(tpep_dropoff_datetime) AS dropoff_datetime,
        @present(passenger_count) AS passenger_count, @number(trip_distance) AS trip_distance,
        @present(ratecodeid) AS rate_code_id, @present(store_and_fwd_flag) AS store_and_fwd_flag,
        pulocationid, dolocationid, @code(payment_type) AS payment_type,
        @number(fare_amount) AS fare_amount,
        coalesce(@number(extra), 0) AS extra,
        coalesce(@number(mta_tax), 0) AS mta_tax,
        coalesce(@number(tip_amount), 0) AS tip_amount,
        coalesce(@number(tolls_amount), 0) AS tolls_amount,
        coalesce(@number(improvement_surcharge), 0) AS improvement_surcharge,
        coalesce(@number(total_amount), 0) AS total_amount,
        coalesce(@number(congestion_surcharge), 0) AS congestion_surcharge,
        received_at
    FROM @trips.judged_trips
    WHERE rule IS NULL
)
SELECT *,
    epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros,
    round_even(least(greatest(coalesce(micros, 0), 0), 14400000000) / 6000, 0) / 1e4
        AS trip_duration_minutes,
    hour(pickup_datetime)::INT AS hour,
    (isodow(pickup_datetime) - 1)::INT AS day_of_week,
    coalesce(isodow(pickup_datetime) >= 6, false) AS is_weekend,
    pickup_datetime::DATE AS pickup_date
FROM typed
