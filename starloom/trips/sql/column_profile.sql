-- The added row without an id counts nowhere, but gives every column a result row.
WITH counts AS (
    SELECT column_name, @present(cell) AS text, count(src_row_id) AS n
    FROM (SELECT * FROM taxi_trips UNION ALL BY NAME SELECT NULL AS src_row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (src_row_id, pulocationid, dolocationid, received_at))))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing_cells,
    coalesce(sum(n) FILTER (text IS NOT NULL), 0)::BIGINT AS present_cells,
    coalesce(sum(n) FILTER (@number(text) IS NOT NULL), 0)::BIGINT AS number_cells,
    count(text) AS distinct_values, max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    max(n) FILTER (text IS NOT NULL) AS top_count
FROM counts
GROUP BY column_name
