WITH contacts AS (
    SELECT hcp_id, call_date AS day, coalesce(actual_calls, 0) AS calls, 0 AS opens
    FROM field_calls WHERE record_type = 'Actual'
    UNION ALL
    SELECT hcp_id, CAST(event_date AS DATE), 0, 1 FROM email_activity
           WHERE activity_status = 'Opened'
), aged AS (
    SELECT s.hcp_id, week_start, coalesce(calls, 0) AS calls, coalesce(opens, 0) AS opens,
           coalesce((week_start + 6 - day) // 7, 0) AS weeks_ago
    FROM {{sales_skeleton}} AS s
    LEFT JOIN (SELECT * FROM contacts WHERE day >= (SELECT min(week_start) FROM weekly_sales)) AS c
      ON c.hcp_id = s.hcp_id AND day <= week_start + 6
)
SELECT hcp_id, week_start,
       sum(if(weeks_ago = 0, calls, 0)) AS calls,
       CAST(sum(if(weeks_ago = 0, opens, 0)) AS BIGINT) AS opens,
       sum(calls * pow(0.8, weeks_ago)) AS call_stock,
       sum(opens * pow(0.8, weeks_ago)) AS open_stock
FROM aged
GROUP BY hcp_id, week_start
