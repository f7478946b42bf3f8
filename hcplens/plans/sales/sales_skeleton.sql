SELECT hcp_id, unnest((SELECT list(week_start) FROM {{calendar_weeks}})) AS week_start, join_date
FROM {{active_entities}}
