WITH sides AS (
    SELECT hcp_id, call_quarter, coalesce(planned_calls_quarter, 0) AS planned,
           coalesce(actual_calls_quarter, 0) AS actual
    FROM {{calls_planned_quarter}} FULL JOIN {{calls_actual_quarter}} USING (hcp_id, call_quarter)
)
SELECT hcp_id, call_quarter, planned AS planned_calls_quarter, actual AS actual_calls_quarter,
       if(planned <> 0, 100 * actual / planned, if(actual > 0, 100, 0)) AS call_attainment_pct,
       10 * actual < 7 * planned AS flag_below_70pct
FROM sides
