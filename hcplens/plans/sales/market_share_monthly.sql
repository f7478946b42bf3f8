WITH monthly AS (
    SELECT CAST(date_trunc('month', week_start) AS DATE) AS month_start, state, channel,
           count(DISTINCT hcp_id) FILTER (our_brand_sales > 0) AS buyers,
           round(sum(coalesce(our_brand_sales, 0)), 2) AS our_sales,
           round(sum(coalesce(competitor_brand_sales, 0)), 2) AS competitor_sales,
           CASE WHEN our_sales + competitor_sales > 0
                THEN our_sales / (our_sales + competitor_sales) END AS brand_share
    FROM weekly_sales LEFT JOIN {{roster_canonical}} USING (hcp_id)
    WHERE week_start IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT present.*, past.brand_share AS brand_share_year_ago
FROM monthly AS present
LEFT JOIN monthly AS past
  ON past.month_start = present.month_start - INTERVAL 12 MONTH
 AND past.state IS NOT DISTINCT FROM present.state
 AND past.channel IS NOT DISTINCT FROM present.channel
