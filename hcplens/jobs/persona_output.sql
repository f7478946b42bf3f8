-- For amounts in whole cents, whose published totals are those of the scorecard.
SELECT hcp_id, hcp_name, specialty, status, join_date, total_our_sales_24m, sales_score,
       email_engagement_score, call_attainment_score, kol_count_24m, kol_score, tenure_days, persona
FROM {{persona_scorecard}}
JOIN {{roster_canonical}} USING (hcp_id)
JOIN {{kol_score}} USING (hcp_id, kol_score)
