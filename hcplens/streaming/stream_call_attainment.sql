SELECT *, (
    SELECT max(call_date) FROM field_calls AS c
    WHERE c.hcp_id = q.hcp_id AND c.call_quarter = q.call_quarter AND record_type = 'Actual'
) AS last_call_date
FROM {{calls_quarter_attainment}} AS q
WHERE call_quarter IS NOT NULL
