-- The repaired tables take the names of the original ones, so one statement scores both.
WITH repairs AS MATERIALIZED (
    SELECT DISTINCT hcp_id, likely_hcp_id FROM {{orphan_activity}}
), clean_sales AS MATERIALIZED (
    SELECT t.* REPLACE (coalesce(likely_hcp_id, t.hcp_id) AS hcp_id)
    FROM weekly_sales AS t LEFT JOIN repairs USING (hcp_id)
), clean_email AS MATERIALIZED (
    SELECT t.* REPLACE (
        coalesce(likely_hcp_id, t.hcp_id) AS hcp_id,
        CASE translate(trim(activity_status, ' '), 'DELIVROPN', 'delivropn')
            WHEN 'delivered' THEN 'Delivered' WHEN 'opened' THEN 'Opened' END AS activity_status)
    FROM (SELECT DISTINCT * FROM email_activity) AS t LEFT JOIN repairs USING (hcp_id)
), clean_calls AS MATERIALIZED (
    SELECT t.* REPLACE (
        coalesce(likely_hcp_id, t.hcp_id) AS hcp_id,
        CASE translate(trim(record_type, ' '), 'PLANEDCTU', 'planedctu')
            WHEN 'planned' THEN 'Planned' WHEN 'actual' THEN 'Actual' END AS record_type)
    FROM field_calls AS t LEFT JOIN repairs USING (hcp_id)
), clean_kol AS MATERIALIZED (
    SELECT t.* REPLACE (coalesce(likely_hcp_id, t.hcp_id) AS hcp_id)
    FROM kol_events AS t LEFT JOIN repairs USING (hcp_id)
), cleansed AS (
    WITH weekly_sales AS (FROM clean_sales), email_activity AS (FROM clean_email),
         field_calls AS (FROM clean_calls), kol_events AS (FROM clean_kol)
    SELECT * FROM {{persona_scorecard}}
)
SELECT hcp_id, o.persona, n.persona AS cleansed_persona,
       n.sales_score - o.sales_score AS sales_score_change,
       n.email_engagement_score - o.email_engagement_score AS email_engagement_score_change,
       n.call_attainment_score - o.call_attainment_score AS call_attainment_score_change,
       n.kol_score - o.kol_score AS kol_score_change
FROM {{persona_scorecard}} AS o JOIN cleansed AS n USING (hcp_id)
WHERE o.persona <> n.persona
