SELECT hcp_id, hcp_name, specialty, join_date, status, total_our_sales_24m,
       total_competitor_sales_24m, avg_weekly_our_sales_24m, sales_volatility_24m, last_sale_date,
       email_engagement_score, opens.last_email_open, kol_count_24m, last_kol_event_date,
       actual_calls_12m, planned_calls_12m, call_coverage_12m
FROM {{roster_canonical}}
LEFT JOIN {{sales_features_24m}} USING (hcp_id)
LEFT JOIN {{email_engagement_24m}} USING (hcp_id)
LEFT JOIN {{email_last_open}} AS opens USING (hcp_id)
LEFT JOIN {{kol_features_24m}} USING (hcp_id)
LEFT JOIN {{call_coverage_12m}} USING (hcp_id)
