SELECT line_id, cells[1] AS hcp_id,
       cells[2] AS transaction_id, times[3] AS event_date, cells[4] AS activity_status,
       cells[5] AS campaign_id,
       ragged OR unreadable AS malformed
FROM {{csv_records}}
WHERE feed = 'email' AND cells[1] IS NOT NULL
