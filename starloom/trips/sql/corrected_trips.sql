WITH changes AS (SELECT DISTINCT * FROM taxi_corrections),
updates AS (
    SELECT src_row_id, count(*) AS updates, max(changed_at) AS last_changed_at,
        any_value(@present(fare_amount) ORDER BY changed_at DESC, change_id DESC) AS fare,
        any_value(@present(trip_distance) ORDER BY changed_at DESC, change_id DESC) AS distance,
        any_value(@present(payment_type) ORDER BY changed_at DESC, change_id DESC) AS payment
    FROM changes
    WHERE change_type = 'update'
    GROUP BY src_row_id
), merged AS (
    SELECT src_row_id, coalesce(fare, fare_amount) AS fare,
        coalesce(distance, trip_distance) AS distance, coalesce(payment, payment_type) AS payment,
        coalesce(updates, 0) AS updates, last_changed_at
    FROM taxi_trips
    LEFT JOIN updates USING (src_row_id)
    WHERE @present(tpep_pickup_datetime) IS NOT NULL
        AND src_row_id NOT IN (SELECT src_row_id FROM changes WHERE change_type = 'void')
)
SELECT src_row_id, @number(fare) AS fare_amount, @number(distance) AS trip_distance,
    @code(payment) AS payment_type, updates, last_changed_at
FROM merged
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
