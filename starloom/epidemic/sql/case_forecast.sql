WITH days AS (
    SELECT *, max(date) OVER (PARTITION BY iso_code) AS last_date FROM @epidemic.averaged_panel
), fits AS (
    SELECT iso_code, last_date, count(*)::INT AS points,
        regr_slope(ln(new_cases_avg7), date - last_date) AS slope,
        regr_intercept(ln(new_cases_avg7), date - last_date) AS intercept
    FROM days
    WHERE new_cases_avg7 > 0 AND date >= last_date - 27
    GROUP BY iso_code, last_date
    HAVING count(*) >= 7
)
SELECT iso_code, last_date + ahead AS forecast_date, points, exp(slope) AS daily_growth_factor,
    exp(intercept + slope * ahead) AS predicted_cases
FROM (SELECT *, unnest(generate_series(1, 14))::INT AS ahead FROM fits)
