SELECT line_id, cells[1] AS hcp_id,
       cells[2] AS hcp_name, cells[3] AS city, cells[4] AS state, cells[5] AS specialty,
       cells[6] AS employment_type, cells[7] AS status, dates[8] AS join_date,
       ragged OR unreadable AS malformed
FROM {{csv_records}}
WHERE feed = 'roster' AND cells[1] IS NOT NULL
