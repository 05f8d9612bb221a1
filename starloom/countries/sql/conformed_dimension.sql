WITH names AS (
    SELECT @trimmed(location) AS name, @present(iso_code) AS code, 0 AS year FROM epidemic_daily
    UNION ALL SELECT @trimmed(country), NULL, 2019 FROM happiness_raw_2019
    UNION ALL SELECT @trimmed(country_name), NULL, 2020 FROM happiness_raw_2020
), keyed AS (
    SELECT *, @name_key(name) AS name_key, count(*) OVER (PARTITION BY name) AS uses
    FROM names
    WHERE name IS NOT NULL
)
SELECT name_key, row_number() OVER (ORDER BY name_key) AS country_id,
    first(name ORDER BY uses DESC, name) AS display_name, min(code) AS iso_code,
    count(*) FILTER (year = 0) AS epidemic_rows, count(*) FILTER (year = 2019) AS rows_2019,
    count(*) FILTER (year = 2020) AS rows_2020
FROM keyed
GROUP BY name_key
