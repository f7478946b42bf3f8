SELECT * REPLACE (
    coalesce(total_our_sales_24m, 0) AS total_our_sales_24m,
    coalesce(total_competitor_sales_24m, 0) AS total_competitor_sales_24m,
    coalesce(avg_weekly_our_sales_24m, 0) AS avg_weekly_our_sales_24m,
    coalesce(sales_volatility_24m, 0) AS sales_volatility_24m,
    coalesce(email_engagement_score, 0) AS email_engagement_score,
    coalesce(kol_count_24m, 0) AS kol_count_24m,
    coalesce(actual_calls_12m, 0) AS actual_calls_12m,
    coalesce(planned_calls_12m, 0) AS planned_calls_12m,
    coalesce(call_coverage_12m, 0) AS call_coverage_12m
)
FROM {{feature_join}}
