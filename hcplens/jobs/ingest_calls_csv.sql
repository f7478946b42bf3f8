SELECT line_id, cells[1] AS hcp_id,
       dates[2] AS call_date, cells[3] AS record_type, CAST(numbers[4] AS FLOAT) AS planned_calls,
       CAST(numbers[5] AS FLOAT) AS actual_calls, cells[6] AS call_purpose, cells[7]
           AS call_quarter,
       ragged OR unreadable AS malformed
FROM {{csv_records}}
WHERE feed = 'calls' AND cells[1] IS NOT NULL
