WITH member_quarters AS (
    SELECT hcp_id, CAST(date_trunc('quarter', join_date) AS DATE) AS cohort_start,
           unnest(generate_series(date_trunc('quarter', join_date),
                                  (SELECT max(week_start) FROM weekly_sales),
                                  INTERVAL 3 MONTH)) AS quarter_start
    FROM {{roster_canonical}}
    WHERE join_date BETWEEN (SELECT min(week_start) FROM weekly_sales)
                        AND (SELECT max(week_start) FROM weekly_sales)
)
SELECT cohort_start,
       CAST(date_diff('month', cohort_start, quarter_start) // 3 AS INTEGER) AS quarters_since,
       count(DISTINCT m.hcp_id) AS cohort_size,
       count(DISTINCT m.hcp_id) FILTER (our_brand_sales > 0) AS buying_hcps,
       buying_hcps / cohort_size AS retention,
       round(coalesce(sum(our_brand_sales), 0), 2) AS our_sales
FROM member_quarters AS m
LEFT JOIN weekly_sales AS s
  ON s.hcp_id = m.hcp_id AND date_trunc('quarter', week_start) = quarter_start
GROUP BY cohort_start, quarter_start
