SELECT hcp_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
       round(coalesce(sum(our_brand_sales), 0), 2) AS our_sales,
       round(coalesce(sum(competitor_brand_sales), 0), 2) AS competitor_sales,
       count(*) FILTER (activity_status = 'Delivered') AS delivered,
       count(*) FILTER (activity_status = 'Opened') AS opened,
       coalesce(sum(planned_calls) FILTER (record_type = 'Planned'), 0) AS planned_calls,
       coalesce(sum(actual_calls) FILTER (record_type = 'Actual'), 0) AS actual_calls,
       count(is_kol) AS kol_rows
FROM (
    SELECT hcp_id, week_start AS day, our_brand_sales, competitor_brand_sales FROM weekly_sales
    UNION ALL BY NAME
    SELECT hcp_id, CAST(event_date AS DATE) AS day, activity_status FROM email_activity
    UNION ALL BY NAME
    SELECT hcp_id, call_date AS day, record_type, planned_calls, actual_calls FROM field_calls
    UNION ALL BY NAME
    SELECT hcp_id, event_date AS day, true AS is_kol FROM kol_events
)
WHERE hcp_id IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2
