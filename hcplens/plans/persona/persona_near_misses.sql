WITH gaps AS (
    SELECT hcp_id, persona,
           unnest(['sales_score', 'email_engagement_score', 'call_attainment_score', 'kol_score'])
               AS missed_score,
           unnest([sales_score, email_engagement_score, call_attainment_score, kol_score])
               AS score_value,
           unnest([80, 60, 80, 60]) AS threshold
    FROM {{persona_scorecard}} JOIN {{active_entities}} USING (hcp_id)
    WHERE tenure_days IS NULL OR tenure_days >= 180
)
SELECT hcp_id, persona, missed_score, score_value, threshold - score_value AS shortfall
FROM gaps
WHERE score_value < threshold
QUALIFY count(*) OVER (PARTITION BY hcp_id) = 1
