WITH raw AS (
    SELECT 2019 AS year, * RENAME (gdp_per_capita AS gdp) FROM happiness_raw_2019
    UNION ALL BY NAME
    SELECT 2020 AS year,
        * RENAME (country_name AS country, ladder_score AS score, logged_gdp_per_capita AS gdp)
    FROM happiness_raw_2020
), typed AS (
    SELECT src_row_id, year, @trimmed(country) AS country, @number(score) AS score,
        @number(gdp) AS gdp, @number(social_support) AS social_support,
        @number(healthy_life_expectancy) AS healthy_life_expectancy, @number(freedom) AS freedom,
        @number(generosity) AS generosity, @number(corruption) AS corruption,
        @present(regional_indicator) AS region, @number(standard_error) AS standard_error
    FROM raw
)
SELECT * EXCLUDE (src_row_id)
FROM typed
WHERE country IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year, country ORDER BY src_row_id) = 1
