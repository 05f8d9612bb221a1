WITH described AS (
    SELECT *, row_number() OVER (PARTITION BY iso_code ORDER BY date)
        - row_number() OVER (PARTITION BY iso_code, location, population ORDER BY date) AS island
    FROM @epidemic.panel
    WHERE location IS NOT NULL AND population IS NOT NULL
), versions AS (
    SELECT iso_code, location, population, min(date) AS valid_from, count(*) AS reports
    FROM described
    GROUP BY iso_code, location, population, island
)
SELECT iso_code, (row_number() OVER history)::INT AS version_no, location, population, valid_from,
    lead(valid_from) OVER history AS valid_to, lead(valid_from) OVER history IS NULL AS is_current,
    reports
FROM versions
WINDOW history AS (PARTITION BY iso_code ORDER BY valid_from)
