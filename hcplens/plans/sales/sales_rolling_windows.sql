WITH dated AS (
    SELECT hcp_id, week_start, sum(coalesce(our_brand_sales, 0)) AS ours,
           sum(coalesce(competitor_brand_sales, 0)) AS theirs
    FROM weekly_sales
    GROUP BY hcp_id, week_start
), totals AS (
    SELECT d.hcp_id, d.week_start,
           round(sum(p.ours) FILTER (p.week_start = d.week_start), 2) AS our_sales,
           round(sum(p.ours) FILTER (d.week_start - p.week_start < 28), 2) AS our_sales_4w,
           round(sum(p.ours) FILTER (d.week_start - p.week_start < 91), 2) AS our_sales_13w,
           round(sum(p.ours), 2) AS our_sales_52w,
           round(sum(p.theirs), 2) AS competitor_sales_52w
    FROM dated AS d
    JOIN dated AS p ON d.hcp_id = p.hcp_id AND d.week_start - p.week_start BETWEEN 0 AND 363
    GROUP BY d.hcp_id, d.week_start
)
SELECT *, CASE WHEN our_sales_52w + competitor_sales_52w > 0
               THEN our_sales_52w / (our_sales_52w + competitor_sales_52w) END AS brand_share_52w
FROM totals
