WITH panel AS @epidemic.panel,
counts AS (
    SELECT iso_code, date, 'cases' AS measure, new_cases AS new_count, total_cases AS total_count
    FROM panel
    UNION ALL SELECT iso_code, date, 'deaths', new_deaths, total_deaths FROM panel
), compared AS (
    SELECT today.*, yesterday.total_count AS previous_total
    FROM counts today
    LEFT JOIN counts yesterday ON yesterday.iso_code = today.iso_code
        AND yesterday.measure = today.measure AND yesterday.date = today.date - 1
), issues AS (
    SELECT 'negative_new' AS issue, * FROM compared WHERE new_count < 0
    UNION ALL SELECT 'total_fell', * FROM compared WHERE total_count < previous_total
    UNION ALL
    SELECT 'mismatch', * FROM compared WHERE abs(total_count - (previous_total + new_count)) > 0.5
)
SELECT iso_code, date, measure, issue, new_count, total_count, previous_total FROM issues
