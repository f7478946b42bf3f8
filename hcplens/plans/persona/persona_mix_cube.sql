WITH levels AS (
    SELECT *, unnest(['state_specialty', 'state', 'specialty', 'all']) AS grain
    FROM {{persona_scorecard}} JOIN {{roster_canonical}} USING (hcp_id)
), mix AS (
    SELECT grain, if(grain LIKE 'state%', state, NULL) AS state,
           if(grain LIKE '%specialty', specialty, NULL) AS specialty, persona,
           count(*) AS hcps, count(*) FILTER (status = 'Active') AS active_hcps,
           round(sum(total_our_sales_24m), 2) AS total_our_sales_24m,
           avg(email_engagement_score) AS avg_email_score,
           avg(call_attainment_score) AS avg_call_score
    FROM levels
    GROUP BY 1, 2, 3, 4
)
SELECT grain, state, specialty, persona, hcps, active_hcps,
       hcps / sum(hcps) OVER (PARTITION BY grain, state, specialty) AS share_of_group,
       total_our_sales_24m, avg_email_score, avg_call_score
FROM mix
