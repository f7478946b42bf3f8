SELECT hcp_id, coalesce(sum(planned_calls), 0) AS planned_calls_12m
FROM field_calls
WHERE hcp_id IS NOT NULL AND record_type = 'Planned'
  AND call_date >= (SELECT start_12m FROM {{as_of_bounds}})
GROUP BY hcp_id
