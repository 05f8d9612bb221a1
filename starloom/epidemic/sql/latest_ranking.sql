WITH latest AS (
    SELECT iso_code, max(date) AS last_date,
        any_value(total_cases ORDER BY date DESC) AS total_cases,
        any_value(total_deaths ORDER BY date DESC) AS total_deaths,
        any_value(population ORDER BY date DESC) FILTER (population > 0) AS population
    FROM @epidemic.panel
    GROUP BY iso_code
), rated AS (
    SELECT *, total_cases * 1e6 / population AS cases_per_million,
        total_deaths * 1e6 / population AS deaths_per_million,
        CASE WHEN total_cases > 0 THEN 100 * total_deaths / total_cases END AS case_fatality_rate
    FROM latest
)
SELECT *,
    CASE WHEN deaths_per_million IS NOT NULL
        THEN rank() OVER (ORDER BY deaths_per_million DESC NULLS LAST) END AS deaths_rank
FROM rated
