-- The typed reports that name a country and a valid day.
SELECT * FROM (
    SELECT @present(iso_code) AS iso_code, @date(date) AS date, src_row_id,
        @present(continent) AS continent, @present(location) AS location,
        @number(total_cases) AS total_cases, @number(new_cases) AS new_cases,
        @number(total_deaths) AS total_deaths, @number(new_deaths) AS new_deaths,
        @number(population) AS population, received_at
    FROM epidemic_daily
)
WHERE iso_code IS NOT NULL AND date IS NOT NULL
