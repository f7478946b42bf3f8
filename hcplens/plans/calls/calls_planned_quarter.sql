SELECT hcp_id, call_quarter, coalesce(sum(planned_calls), 0) AS planned_calls_quarter
FROM field_calls
WHERE hcp_id IS NOT NULL AND record_type = 'Planned'
GROUP BY hcp_id, call_quarter
