SELECT hcp_id, coalesce(sum(actual_calls), 0) AS actual_calls_12m
FROM field_calls
WHERE hcp_id IS NOT NULL AND record_type = 'Actual'
  AND call_date >= (SELECT start_12m FROM {{as_of_bounds}})
GROUP BY hcp_id
