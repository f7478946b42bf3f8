WITH winners AS (
    SELECT * FROM sales_restatements
    WHERE hcp_id IS NOT NULL AND week_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hcp_id, week_start, channel ORDER BY changed_at DESC, restatement_id DESC
    ) = 1
)
SELECT hcp_id, week_start, our_brand_sales, competitor_brand_sales, channel, restatement_id
FROM winners
WHERE is_removed IS NOT TRUE
UNION ALL
SELECT *, NULL
FROM weekly_sales AS s
WHERE NOT EXISTS (
    SELECT 1 FROM winners AS w
    WHERE w.hcp_id = s.hcp_id AND w.week_start = s.week_start
      AND w.channel IS NOT DISTINCT FROM s.channel
)
