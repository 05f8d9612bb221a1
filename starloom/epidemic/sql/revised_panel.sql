WITH revisions AS (
    SELECT @present(iso_code) AS iso_code, @date(date) AS date,
        revision_id, revised_at, change_type,
        @number(total_cases) AS total_cases, @number(new_cases) AS new_cases,
        @number(total_deaths) AS total_deaths, @number(new_deaths) AS new_deaths
    FROM epidemic_revisions
), deciding AS (
    SELECT * FROM revisions
    WHERE change_type IN ('upsert', 'delete') AND iso_code IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY iso_code, date ORDER BY revised_at DESC, revision_id DESC) = 1
), days AS (
    SELECT * FROM deciding WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT * FROM @epidemic.panel panel ANTI JOIN deciding USING (iso_code, date)
)
SELECT iso_code, date, revision_id, total_cases, new_cases, total_deaths, new_deaths,
    avg(new_cases) OVER (PARTITION BY iso_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
        AS new_cases_avg7
FROM days
