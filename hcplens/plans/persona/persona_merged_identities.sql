-- The tables with master ids take the names of the original ones, so one statement scores both.
WITH clusters AS MATERIALIZED (
    SELECT * FROM {{roster_identity_clusters}}
), merged_roster AS MATERIALIZED (
    SELECT t.* REPLACE (master_hcp_id AS hcp_id)
    FROM hcp_roster AS t LEFT JOIN clusters USING (hcp_id)
), merged_sales AS MATERIALIZED (
    SELECT t.* REPLACE (master_hcp_id AS hcp_id)
    FROM weekly_sales AS t LEFT JOIN clusters USING (hcp_id)
), merged_email AS MATERIALIZED (
    SELECT t.* REPLACE (master_hcp_id AS hcp_id)
    FROM email_activity AS t LEFT JOIN clusters USING (hcp_id)
), merged_calls AS MATERIALIZED (
    SELECT t.* REPLACE (master_hcp_id AS hcp_id)
    FROM field_calls AS t LEFT JOIN clusters USING (hcp_id)
), merged_kol AS MATERIALIZED (
    SELECT t.* REPLACE (master_hcp_id AS hcp_id)
    FROM kol_events AS t LEFT JOIN clusters USING (hcp_id)
), persons AS (
    WITH hcp_roster AS (FROM merged_roster), weekly_sales AS (FROM merged_sales),
         email_activity AS (FROM merged_email), field_calls AS (FROM merged_calls),
         kol_events AS (FROM merged_kol)
    SELECT * FROM {{persona_scorecard}}
)
SELECT clusters.hcp_id, master_hcp_id, cluster_size, own.sales_score, own.persona,
       persons.sales_score AS merged_sales_score, persons.persona AS merged_persona
FROM clusters
JOIN {{persona_scorecard}} AS own ON own.hcp_id = clusters.hcp_id
JOIN persons ON persons.hcp_id = master_hcp_id
