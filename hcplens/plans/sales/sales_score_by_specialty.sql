WITH totals AS (
    SELECT hcp_id, specialty, round(coalesce(total_our_sales_24m, 0), 2) AS total
    FROM {{roster_canonical}} LEFT JOIN {{sales_features_24m}} USING (hcp_id)
), cuts AS (
    SELECT specialty,
           [sorted[CAST(ceil(len(sorted) * k / 5) AS INTEGER)] FOR k IN [1, 2, 3, 4]] AS points
    FROM (SELECT specialty, list(total ORDER BY total) AS sorted FROM totals GROUP BY specialty)
)
SELECT hcp_id, totals.specialty, total AS total_our_sales_24m,
       CAST(20 + 20 * len([cut FOR cut IN points IF cut <= total]) AS INTEGER) AS peer_sales_score,
       cume_dist() OVER (PARTITION BY totals.specialty ORDER BY total) AS peer_percentile
FROM totals JOIN cuts ON totals.specialty IS NOT DISTINCT FROM cuts.specialty
