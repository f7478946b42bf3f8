WITH credits AS (
    SELECT hcp_id, week_start AS day, week_start AS judged_on, our_brand_sales AS ours,
           competitor_brand_sales AS theirs, NULL AS calls, NULL AS restated
    FROM weekly_sales
    UNION ALL
    SELECT hcp_id, call_date, call_date, NULL, NULL, CAST(actual_calls AS DOUBLE), NULL
    FROM field_calls WHERE record_type = 'Actual'
    UNION ALL
    SELECT hcp_id, week_start, (SELECT ref_date FROM {{as_of_bounds}}), NULL, NULL, NULL,
           our_brand_sales
    FROM weekly_sales
)
SELECT territory_id, CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
       count(DISTINCT credits.hcp_id) FILTER (ours > 0) AS buyers,
       round(coalesce(sum(ours), 0), 2) AS our_sales,
       round(coalesce(sum(theirs), 0), 2) AS competitor_sales,
       coalesce(sum(calls), 0) AS actual_calls,
       round(coalesce(sum(restated), 0), 2) AS restated_our_sales
FROM credits
LEFT JOIN {{territory_moves}} AS moves
    ON credits.hcp_id = moves.hcp_id AND judged_on >= valid_from AND judged_on < valid_until
WHERE day IS NOT NULL
GROUP BY ALL
