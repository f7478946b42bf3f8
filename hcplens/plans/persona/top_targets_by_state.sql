WITH candidates AS (
    SELECT state, persona, hcp_id, hcp_name, round(total_competitor_sales_24m, 2) AS theirs,
           scored.total_our_sales_24m AS ours
    FROM {{persona_scorecard}} AS scored
    JOIN {{roster_canonical}} USING (hcp_id)
    JOIN {{sales_features_24m}} USING (hcp_id)
    WHERE status = 'Active'
)
SELECT state, persona,
       CAST(row_number() OVER (PARTITION BY state, persona ORDER BY theirs DESC, hcp_id) AS INTEGER)
           AS target_rank,
       hcp_id, hcp_name, theirs AS total_competitor_sales_24m, ours AS total_our_sales_24m
FROM candidates
WHERE theirs > 0
QUALIFY target_rank <= 20
