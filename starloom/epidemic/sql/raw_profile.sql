SELECT count(*) AS row_count, count(DISTINCT @present(iso_code)) AS countries,
    min(@date(date)) AS first_date, max(@date(date)) AS last_date
FROM epidemic_daily
