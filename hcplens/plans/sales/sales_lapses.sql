WITH gaps AS (
    SELECT hcp_id, week_start AS last_purchase,
           lead(week_start) OVER (PARTITION BY hcp_id ORDER BY week_start) AS next_purchase,
           CAST(coalesce(next_purchase, (SELECT max(week_start) FROM weekly_sales)) - week_start
                AS INTEGER) AS gap_days
    FROM (
        SELECT DISTINCT hcp_id, week_start FROM weekly_sales
        WHERE hcp_id IS NOT NULL AND week_start IS NOT NULL AND our_brand_sales > 0
    )
)
SELECT *, (
    SELECT round(coalesce(sum(competitor_brand_sales), 0), 2) FROM weekly_sales AS s
    WHERE s.hcp_id = gaps.hcp_id AND week_start > last_purchase
      AND week_start < coalesce(next_purchase, DATE 'infinity')
) AS competitor_sales_in_gap
FROM gaps
WHERE gap_days > 91
