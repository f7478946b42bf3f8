SELECT hcp_id, transaction_id, sent_at, delivered_at, opened_at,
       if(opened, 'Opened', if(delivered, 'Delivered', if(sent, 'Sent', 'Other'))) AS stage,
       opened AND NOT delivered AS opened_but_not_delivered,
       coalesce(delivered_at < sent_at, false)
           OR coalesce(opened_at < greatest(sent_at, delivered_at), false) AS out_of_order
FROM {{mail_summaries}}
