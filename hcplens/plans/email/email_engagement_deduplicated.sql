WITH counts AS (
    SELECT hcp_id,
           count(DISTINCT (transaction_id, event_date, campaign_id))
               FILTER (activity_status = 'Opened') AS open_events,
           count(DISTINCT (transaction_id, event_date, campaign_id))
               FILTER (activity_status = 'Delivered') AS delivery_events,
           count(DISTINCT [transaction_id]) FILTER (activity_status = 'Opened') AS opened_mails,
           count(DISTINCT [transaction_id]) FILTER (activity_status = 'Delivered')
               AS delivered_mails
    FROM email_activity
    WHERE event_date >= (SELECT start_24m FROM {{as_of_bounds}})
    GROUP BY hcp_id
)
SELECT hcp_id, email_engagement_score AS raw_score,
       if(delivery_events > 0, 100 * open_events / delivery_events, if(open_events > 0, 100, 0))
           AS distinct_event_score,
       if(delivered_mails > 0, 100 * opened_mails / delivered_mails, if(opened_mails > 0, 100, 0))
           AS per_mail_score
FROM {{email_engagement_24m}} JOIN counts USING (hcp_id)
