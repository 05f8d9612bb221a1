SELECT 'trips' AS feed, 'raw' AS table_name, count(*) AS row_count FROM taxi_trips
UNION ALL SELECT 'trips', 'dim_time', count(*) FROM @trips.dim_time
UNION ALL SELECT 'trips', 'dim_payment', count(*) FROM @trips.dim_payment
UNION ALL SELECT 'trips', 'fact_trips', count(*) FROM @trips.clean_trips
UNION ALL SELECT 'epidemic', 'raw', count(*) FROM epidemic_daily
UNION ALL SELECT 'epidemic', 'dim_country', count(*) FROM @epidemic.dim_country
UNION ALL SELECT 'epidemic', 'dim_date', count(*) FROM @epidemic.dim_date
UNION ALL SELECT 'epidemic', 'fact_epidemic', count(*) FROM @epidemic.panel
UNION ALL SELECT 'happiness', 'dim_country', count(DISTINCT country) FROM @happiness.scores
UNION ALL SELECT 'happiness', 'dim_year', count(DISTINCT year) FROM @happiness.scores
UNION ALL SELECT 'happiness', 'fact_happiness', count(*) FROM @happiness.scores
UNION ALL
SELECT 'happiness', 'raw', count(*) + (SELECT count(*) FROM happiness_raw_2020)
FROM happiness_raw_2019
