WITH sides AS (
    SELECT hcp_id, coalesce(planned_calls_12m, 0) AS planned, coalesce(actual_calls_12m, 0)
           AS actual
    FROM {{calls_planned_12m}} FULL JOIN {{calls_actual_12m}} USING (hcp_id)
)
SELECT hcp_id, planned AS planned_calls_12m, actual AS actual_calls_12m,
       if(planned <> 0, actual / planned, if(actual > 0, 1, 0)) AS call_coverage_12m,
       if(planned <> 0, 100 * actual / planned, if(actual > 0, 100, 0)) AS call_attainment_score
FROM sides
