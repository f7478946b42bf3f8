SELECT *, list_contains(statuses, 'Opened') AND NOT list_contains(statuses, 'Delivered')
              AS opened_but_not_delivered
FROM (
    SELECT hcp_id, transaction_id, list_sort(list_distinct(list(activity_status))) AS statuses,
           min(event_date) AS first_event, max(event_date) AS last_event, count(*) AS events_count
    FROM (SELECT DISTINCT * FROM email_activity WHERE hcp_id IS NOT NULL)
    GROUP BY hcp_id, transaction_id
)
