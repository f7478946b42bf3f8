SELECT line_id, cells[1] AS hcp_id,
       cells[2] AS event_id, cells[3] AS event_type, dates[4] AS event_date, cells[5] AS title,
       cells[6] AS venue,
       ragged OR unreadable AS malformed
FROM {{csv_records}}
WHERE feed = 'kol' AND cells[1] IS NOT NULL
