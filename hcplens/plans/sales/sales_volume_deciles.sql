WITH volumes AS (
    SELECT hcp_id,
           round(coalesce(total_our_sales_24m, 0) + coalesce(total_competitor_sales_24m, 0), 2)
               AS market_volume,
           CAST(round(market_volume * 100) AS HUGEINT) AS in_cents
    FROM {{roster_canonical}} JOIN {{sales_features_24m}} USING (hcp_id)
)
SELECT hcp_id, market_volume,
       row_number() OVER ranked AS volume_rank,
       sum(in_cents) OVER ranked / sum(in_cents) OVER () AS cumulative_share,
       CAST(10 - 10 * (sum(in_cents) OVER ranked - in_cents) // sum(in_cents) OVER () AS INTEGER)
           AS decile
FROM volumes
WHERE market_volume > 0
WINDOW ranked AS (ORDER BY market_volume DESC, hcp_id)
