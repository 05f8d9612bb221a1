WITH countries AS (
    SELECT @name_key(location) AS name_key, total_deaths, population
    FROM @epidemic.panel
    WHERE location IS NOT NULL AND total_deaths IS NOT NULL AND population > 0
    QUALIFY date = max(date) OVER (PARTITION BY iso_code)
), scores AS (
    SELECT @name_key(country_name) AS name_key, arg_min(@number(ladder_score), src_row_id) AS score
    FROM happiness_raw_2020
    WHERE @present(country_name) IS NOT NULL AND @number(ladder_score) IS NOT NULL
    GROUP BY 1
)
SELECT floor(score)::BIGINT AS score_band, count(*) AS countries,
    sum(total_deaths) * 1e6 / sum(population) AS deaths_per_million,
    median(total_deaths * 1e6 / population) AS median_deaths_per_million
FROM countries
LEFT JOIN scores USING (name_key)
GROUP BY 1
