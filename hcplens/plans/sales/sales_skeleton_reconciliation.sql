SELECT CAST(date_trunc('month', week_start) AS DATE) AS month_start,
       CASE WHEN s.hcp_id IS NULL THEN 'missing_id'
            WHEN week_start IS NULL THEN 'missing_week'
            WHEN h.hcp_id IS NULL THEN 'not_on_roster'
            WHEN status <> 'Active' THEN 'terminated'
            WHEN (week_start - (SELECT min(week_start) FROM weekly_sales)) % 7 <> 0 THEN 'off_grid'
            WHEN join_date IS NULL OR join_date > week_start THEN 'outside_tenure'
            ELSE 'in_tenure' END AS fate,
       count(*) AS sales_rows,
       round(sum(coalesce(our_brand_sales, 0)), 2) AS our_sales,
       round(sum(coalesce(competitor_brand_sales, 0)), 2) AS competitor_sales
FROM weekly_sales AS s LEFT JOIN {{roster_canonical}} AS h ON s.hcp_id = h.hcp_id
GROUP BY 1, 2
