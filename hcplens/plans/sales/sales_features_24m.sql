SELECT hcp_id,
       sum(our_brand_sales) AS total_our_sales_24m,
       sum(competitor_brand_sales) AS total_competitor_sales_24m,
       avg(our_brand_sales) AS avg_weekly_our_sales_24m,
       stddev_samp(our_brand_sales) AS sales_volatility_24m,
       max(week_start) AS last_sale_date
FROM weekly_sales
WHERE hcp_id IS NOT NULL AND week_start >= (SELECT start_24m FROM {{as_of_bounds}})
GROUP BY hcp_id
