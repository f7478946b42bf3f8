WITH quarters AS (
    SELECT call_quarter, persona, planned_calls_quarter AS planned, actual_calls_quarter AS actual,
           flag_below_70pct
    FROM {{calls_quarter_attainment}} JOIN {{persona}} USING (hcp_id)
    WHERE call_quarter IS NOT NULL
)
SELECT call_quarter, persona,
       count(*) FILTER (planned > 0) AS targeted_hcps,
       count(*) FILTER (planned > 0 AND actual > 0) AS reached_hcps,
       count(*) FILTER (planned > 0 AND flag_below_70pct) AS below_70pct_hcps,
       count(*) FILTER (planned <= 0 AND actual > 0) AS unplanned_hcps,
       100 * reached_hcps / nullif(targeted_hcps, 0) AS reach_pct,
       avg(actual) FILTER (planned > 0 AND actual > 0) AS call_frequency
FROM quarters
GROUP BY call_quarter, persona
