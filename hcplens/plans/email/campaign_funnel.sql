SELECT campaign_id, count(*) AS mails, count(DISTINCT hcp_id) AS recipients,
       count(*) FILTER (sent) AS sent_mails,
       count(*) FILTER (delivered) AS delivered_mails,
       count(*) FILTER (opened) AS opened_mails,
       count(*) FILTER (opened AND NOT delivered) AS opened_undelivered_mails,
       (opened_mails - opened_undelivered_mails) / nullif(delivered_mails, 0) AS open_rate
FROM {{mail_summaries}}
GROUP BY campaign_id
