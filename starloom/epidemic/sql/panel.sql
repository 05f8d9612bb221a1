SELECT * EXCLUDE (received_at)
FROM @epidemic.keyed_reports
QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY src_row_id) = 1
