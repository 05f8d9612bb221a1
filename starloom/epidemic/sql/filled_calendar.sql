WITH panel AS @epidemic.panel,
calendar AS (
    SELECT iso_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM panel
    GROUP BY iso_code
)
SELECT calendar.iso_code, calendar.date, panel.date IS NOT NULL AS reported,
    (calendar.date - max(panel.date) OVER so_far)::INT AS days_since_report, new_cases,
    last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases,
    last_value(total_deaths IGNORE NULLS) OVER so_far AS total_deaths
FROM calendar
LEFT JOIN panel ON panel.iso_code = calendar.iso_code AND panel.date = calendar.date
WINDOW so_far AS (PARTITION BY calendar.iso_code ORDER BY calendar.date)
