WITH placed AS (
    SELECT specialty, our_brand_sales, competitor_brand_sales,
           unnest([week_start - CAST(days AS INTEGER) FOR days IN range(28)]) AS window_start
    FROM weekly_sales LEFT JOIN {{roster_canonical}} USING (hcp_id)
)
SELECT window_start, specialty, count(*) AS sales_rows,
       round(sum(coalesce(our_brand_sales, 0)), 2) AS our_sales,
       round(sum(coalesce(competitor_brand_sales, 0)), 2) AS competitor_sales,
       CASE WHEN our_sales + competitor_sales > 0
            THEN our_sales / (our_sales + competitor_sales) END AS brand_share
FROM placed
WHERE isodow(window_start) = 1
GROUP BY window_start, specialty
