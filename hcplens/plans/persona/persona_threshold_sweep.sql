WITH scenarios AS (
    SELECT *, unnest([-10, -5, 0, 5, 10]) AS dc
    FROM (
        SELECT sales_score AS s, email_engagement_score AS e, call_attainment_score AS c,
               kol_score AS k, tenure_days, total_our_sales_24m AS total, persona AS present,
               unnest([-10, -5, 0, 5, 10]) AS de
        FROM {{persona_scorecard}}
    )
), assigned AS (
    SELECT *, CASE
        WHEN tenure_days < 180 THEN 'Unknown'
        WHEN s >= 80 AND e >= 60 + de AND c >= 80 + dc AND k >= 60 THEN 'High Performer'
        WHEN s >= 50 AND e >= 40 + de AND c >= 50 + dc AND k >= 20
             AND s <= 79 AND e <= 79 + de AND c <= 79 + dc AND k <= 79 THEN 'Growth Potential'
        WHEN (s <= 40)::INTEGER + (e <= 30 + de)::INTEGER + (c <= 40 + dc)::INTEGER
             + (k = 0)::INTEGER >= 2 THEN 'At Risk'
        ELSE 'Unknown' END AS persona
    FROM scenarios
)
SELECT de AS email_shift, dc AS call_shift, persona, count(*) AS hcps,
       count(*) FILTER (persona <> present) AS moved_in_hcps,
       round(sum(total), 2) AS total_our_sales_24m
FROM assigned
GROUP BY de, dc, persona
