SELECT hcp_id, week_start, join_date,
       coalesce(our_brand_sales, 0) AS our_brand_sales,
       coalesce(competitor_brand_sales, 0) AS competitor_brand_sales,
       channel,
       coalesce(week_start >= join_date, false) AS in_tenure
FROM {{sales_skeleton}} LEFT JOIN weekly_sales USING (hcp_id, week_start)
