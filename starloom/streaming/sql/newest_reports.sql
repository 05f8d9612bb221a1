WITH newest AS (
    SELECT * FROM @epidemic.keyed_reports
    QUALIFY row_number() OVER (
        PARTITION BY iso_code, date ORDER BY received_at DESC, src_row_id DESC) = 1
)
SELECT iso_code, date, new_cases, new_deaths, avg(new_cases) OVER week AS new_cases_avg7,
    avg(new_deaths) OVER week AS new_deaths_avg7,
    CASE WHEN population > 0 THEN new_cases * 1e6 / population END AS new_cases_per_million
FROM newest
WINDOW week AS (PARTITION BY iso_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
