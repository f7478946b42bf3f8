SELECT DISTINCT hcp_id, transaction_id, event_date, activity_status, campaign_id FROM email_activity
