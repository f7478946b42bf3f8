WITH scores AS (
    SELECT sales_score AS s, email_engagement_score AS e, call_attainment_score AS c, kol_score
           AS k,
           tenure_days, low_flags_sum, rule_no AS winner
    FROM {{persona_scorecard}}
), rules AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS rule_no,
           unnest(['Unknown', 'High Performer', 'Growth Potential', 'At Risk',
                   'Low Engagement Stable', 'Unknown']) AS persona,
           unnest([
               count(*) FILTER (tenure_days < 180),
               count(*) FILTER (s >= 80 AND e >= 60 AND c >= 80 AND k >= 60),
               count(*) FILTER (s >= 50 AND e >= 40 AND c >= 50 AND k >= 20
                                AND greatest(s, e, c, k) <= 79),
               count(*) FILTER (low_flags_sum >= 2),
               count(*) FILTER (s <= 40 AND e <= 20 AND c <= 30 AND k <= 20),
               count(*)
           ]) AS matching_hcps
    FROM scores
)
SELECT rule_no, persona, matching_hcps, count(winner) AS assigned_hcps,
       matching_hcps > 0 AND count(winner) = 0 AS shadowed
FROM rules LEFT JOIN scores ON winner = rule_no
GROUP BY rule_no, persona, matching_hcps
