WITH opt_outs AS (
    SELECT hcp_id, min(event_date) AS unsubscribed_at
    FROM email_activity
    WHERE activity_status = 'Unsubscribed'
    GROUP BY hcp_id
)
SELECT hcp_id, unsubscribed_at, count(*) AS unwanted_mails, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM {{mail_summaries}} JOIN opt_outs USING (hcp_id)
WHERE sent_at > unsubscribed_at + INTERVAL 10 DAY
GROUP BY ALL
