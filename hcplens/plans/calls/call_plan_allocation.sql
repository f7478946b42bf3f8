WITH hcps AS (
    SELECT hcp_id, state, status,
           round(coalesce(total_our_sales_24m, 0) + coalesce(total_competitor_sales_24m, 0), 2)
               AS market_volume,
           coalesce(actual_calls_12m, 0) / 4 AS recent_calls,
           if(status = 'Active', CAST(round(greatest(market_volume, 0) * 100) AS HUGEINT), 0)
               AS in_cents
    FROM {{roster_canonical}}
    LEFT JOIN {{sales_features_24m}} USING (hcp_id)
    LEFT JOIN {{call_coverage_12m}} USING (hcp_id)
), ranked AS (
    SELECT *, CAST(greatest(floor(sum(recent_calls) OVER region), 0) AS BIGINT) AS state_capacity,
           sum(in_cents) OVER (region ORDER BY market_volume DESC, hcp_id) AS held,
           nullif(sum(in_cents) OVER region, 0) AS whole
    FROM hcps
    WINDOW region AS (PARTITION BY state)
)
SELECT hcp_id, state, market_volume, recent_calls, state_capacity,
       CAST(coalesce(state_capacity * held // whole - state_capacity * (held - in_cents) // whole,
                     0) AS BIGINT) AS proposed_calls
FROM ranked
WHERE status = 'Active'
