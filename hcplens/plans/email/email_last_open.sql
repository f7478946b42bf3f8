SELECT hcp_id, max(event_date) AS last_email_open
FROM email_activity
WHERE hcp_id IS NOT NULL AND activity_status = 'Opened'
GROUP BY hcp_id
