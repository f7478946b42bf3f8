SELECT hcp_id, call_quarter, coalesce(sum(actual_calls), 0) AS actual_calls_quarter
FROM field_calls
WHERE hcp_id IS NOT NULL AND record_type = 'Actual'
GROUP BY hcp_id, call_quarter
