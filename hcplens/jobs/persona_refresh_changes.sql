-- The corrected tables take the names of the original ones, so the same statement scores them.
WITH new_roster AS MATERIALIZED (SELECT * FROM {{roster_upsert}}),
new_sales AS MATERIALIZED (SELECT * FROM {{sales_restatement_merge}}),
corrected AS (
    WITH hcp_roster AS (SELECT * FROM new_roster), weekly_sales AS (SELECT * FROM new_sales)
    SELECT * FROM {{persona_scorecard}}
)
SELECT hcp_id,
       CASE WHEN o.hcp_id IS NULL THEN 'insert' WHEN n.hcp_id IS NULL
           THEN 'delete' ELSE 'update' END
           AS change_type,
       o.sales_score AS old_sales_score, n.sales_score AS new_sales_score,
       o.persona AS old_persona, n.persona AS new_persona
FROM {{persona_scorecard}} AS o FULL JOIN corrected AS n USING (hcp_id)
WHERE o.sales_score IS DISTINCT FROM n.sales_score OR o.persona IS DISTINCT FROM n.persona
