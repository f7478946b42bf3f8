SELECT hcp_id, transaction_id, event_date, activity_status, campaign_id, count(*) AS copies
FROM email_activity
GROUP BY ALL
