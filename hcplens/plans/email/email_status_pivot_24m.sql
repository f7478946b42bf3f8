SELECT hcp_id,
       count(*) FILTER (activity_status = 'Sent') AS sent,
       count(*) FILTER (activity_status = 'Delivered') AS delivered,
       count(*) FILTER (activity_status = 'Opened') AS opened
FROM email_activity
WHERE hcp_id IS NOT NULL AND event_date >= (SELECT start_24m FROM {{as_of_bounds}})
GROUP BY hcp_id
