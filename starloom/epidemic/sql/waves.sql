WITH rated AS (
    SELECT iso_code, date, new_cases_avg7 * 1e6 / people AS rate
    FROM @epidemic.averaged_panel
    WHERE rate IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (rate < 100) OVER (PARTITION BY iso_code ORDER BY date) AS lows_before
    FROM rated
), peaks AS (
    SELECT *, max(rate) OVER (PARTITION BY iso_code, lows_before) AS peak
    FROM runs
    WHERE rate >= 100
)
SELECT iso_code, (row_number() OVER (PARTITION BY iso_code ORDER BY lows_before))::INT AS wave_no,
    min(date) AS start_date, max(date) AS end_date, (max(date) - min(date) + 1)::INT AS days,
    max(rate) AS peak_rate, min(date) FILTER (rate >= peak - 1e-9) AS peak_date
FROM peaks
GROUP BY iso_code, lows_before
HAVING max(date) - min(date) + 1 >= 14
