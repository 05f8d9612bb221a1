SELECT src_row_id, @present(iso_code) AS iso_code, @present(location) AS location,
    @date(date) AS date, @number(new_cases) AS new_cases, @present(notes) AS notes, received_at
FROM epidemic_daily
