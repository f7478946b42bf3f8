WITH scores AS (
    SELECT hcp_id, total_our_sales_24m, sales_score AS s,
           coalesce(email_engagement_score, 0) AS e, call_attainment_score AS c, kol_score AS k,
           CAST((SELECT ref_date FROM {{as_of_bounds}}) - join_date AS INTEGER) AS tenure_days
    FROM {{roster_canonical}}
    JOIN {{sales_score}} USING (hcp_id)
    JOIN {{call_attainment_score}} USING (hcp_id)
    JOIN {{kol_score}} USING (hcp_id)
    LEFT JOIN {{email_engagement_24m}} USING (hcp_id)
)
SELECT hcp_id, total_our_sales_24m, s AS sales_score, e AS email_engagement_score,
       c AS call_attainment_score, k AS kol_score, tenure_days,
       (s <= 40)::INTEGER + (e <= 30)::INTEGER + (c <= 40)::INTEGER + (k <= 0)::INTEGER
           AS low_flags_sum,
       CASE WHEN tenure_days < 180 THEN 1
            WHEN s >= 80 AND e >= 60 AND c >= 80 AND k >= 60 THEN 2
            WHEN s >= 50 AND e >= 40 AND c >= 50 AND k >= 20 AND greatest(s, e, c, k) <= 79 THEN 3
            WHEN low_flags_sum >= 2 THEN 4
            WHEN s <= 40 AND e <= 20 AND c <= 30 AND k <= 20 THEN 5
            ELSE 6 END AS rule_no,
       ['Unknown', 'High Performer', 'Growth Potential', 'At Risk', 'Low Engagement Stable',
        'Unknown'][rule_no] AS persona
FROM scores
