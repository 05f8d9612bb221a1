WITH trips AS (SELECT * FROM @trips.fact_trips),
days AS (SELECT * FROM @epidemic.fact_epidemic),
scores AS (SELECT * FROM @happiness.fact_happiness),
links (feed, dimension, member_id, member, measure) AS (
    SELECT 'trips', 'dim_time', time_id, day_of_week || '-' || hour, fare_amount
    FROM trips JOIN @trips.dim_time USING (time_id)
    UNION ALL
    SELECT 'trips', 'dim_payment', payment_id, payment_type, fare_amount
    FROM trips JOIN @trips.dim_payment USING (payment_id)
    UNION ALL
    SELECT 'epidemic', 'dim_country', country_id, iso_code, new_cases
    FROM days JOIN @epidemic.dim_country USING (country_id)
    UNION ALL
    SELECT 'epidemic', 'dim_date', date_id, date::VARCHAR, new_cases
    FROM days JOIN @epidemic.dim_date USING (date_id)
    UNION ALL
    SELECT 'happiness', 'dim_country', country_id, country, score FROM scores
    UNION ALL
    SELECT 'happiness', 'dim_year', year_id, year::VARCHAR, score FROM scores
)
SELECT feed, dimension, member_id, member, count(*) AS fact_rows, sum(measure) AS measure_sum
FROM links
GROUP BY ALL
