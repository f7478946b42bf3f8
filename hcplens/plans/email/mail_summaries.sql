SELECT hcp_id, transaction_id, min(campaign_id) AS campaign_id,
       count(*) FILTER (activity_status = 'Sent') > 0 AS sent,
       count(*) FILTER (activity_status = 'Delivered') > 0 AS delivered,
       count(*) FILTER (activity_status = 'Opened') > 0 AS opened,
       min(event_date) FILTER (activity_status = 'Sent') AS sent_at,
       min(event_date) FILTER (activity_status = 'Delivered') AS delivered_at,
       min(event_date) FILTER (activity_status = 'Opened') AS opened_at
FROM email_activity
WHERE hcp_id IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY hcp_id, transaction_id
