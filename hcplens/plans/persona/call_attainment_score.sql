SELECT hcp_id, coalesce(planned_calls_12m, 0) AS planned_calls_12m,
       coalesce(actual_calls_12m, 0) AS actual_calls_12m,
       coalesce(call_attainment_score, 0) AS call_attainment_score
FROM {{roster_canonical}} LEFT JOIN {{call_coverage_12m}} USING (hcp_id)
