SELECT hcp_id, sent, delivered, opened,
       if(delivered > 0, 100 * opened / delivered, if(opened > 0, 100, 0))
           AS email_engagement_score,
       last_email_open
FROM {{email_status_pivot_24m}} LEFT JOIN {{email_last_open}} USING (hcp_id)
