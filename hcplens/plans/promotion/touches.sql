SELECT DISTINCT * FROM (
    SELECT hcp_id, call_date AS day, 'call' AS kind FROM field_calls
    WHERE record_type = 'Actual' AND actual_calls > 0
    UNION ALL
    SELECT hcp_id, CAST(event_date AS DATE), 'email' FROM email_activity
    WHERE activity_status = 'Opened'
    UNION ALL
    SELECT hcp_id, event_date, 'kol' FROM kol_events
)
WHERE hcp_id IS NOT NULL AND day IS NOT NULL
