WITH countries AS (
    SELECT continent, date_trunc('week', date)::DATE AS week_start, iso_code,
        sum(new_cases) AS cases, sum(new_deaths) AS deaths,
        CASE WHEN count(new_cases) > 0 THEN max(population) FILTER (population > 0) END AS people
    FROM @epidemic.panel
    GROUP BY 1, 2, 3
)
SELECT continent, week_start, count(*) AS countries, sum(cases) AS new_cases,
    sum(deaths) AS new_deaths, sum(people) AS population,
    sum(cases) FILTER (people IS NOT NULL) * 1e6 / sum(people) AS cases_per_million
FROM countries
GROUP BY continent, week_start
