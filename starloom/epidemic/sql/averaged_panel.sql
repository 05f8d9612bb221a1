-- The panel with its 7-day averages; `people` is the population where that is positive.
SELECT *, avg(new_cases) OVER week AS new_cases_avg7, avg(new_deaths) OVER week AS new_deaths_avg7,
    CASE WHEN population > 0 THEN population END AS people
FROM @epidemic.panel
WINDOW week AS (PARTITION BY iso_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
