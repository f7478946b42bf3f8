SELECT DISTINCT hcp_id, transaction_id, event_date AS sent_at,
       event_date + INTERVAL 24 HOUR AS deadline
FROM email_activity AS s
WHERE activity_status = 'Sent' AND hcp_id IS NOT NULL AND transaction_id IS NOT NULL
  AND event_date + INTERVAL 24 HOUR < (SELECT max(event_date) FROM email_activity)
  AND NOT EXISTS (
      SELECT 1 FROM email_activity AS d
      WHERE d.activity_status = 'Delivered'
        AND d.hcp_id = s.hcp_id AND d.transaction_id = s.transaction_id
        AND d.event_date BETWEEN s.event_date AND s.event_date + INTERVAL 24 HOUR
  )
