WITH totals AS (
    SELECT hcp_id, round(coalesce(total_our_sales_24m, 0), 2) AS total
    FROM {{roster_canonical}} LEFT JOIN {{sales_features_24m}} USING (hcp_id)
), cuts AS (
    SELECT [sorted[CAST(ceil(len(sorted) * k / 5) AS INTEGER)] FOR k IN [1, 2, 3, 4]] AS points
    FROM (SELECT list(total ORDER BY total) AS sorted FROM totals)
)
SELECT hcp_id, total AS total_our_sales_24m,
       CAST(20 + 20 * len([cut FOR cut IN points IF cut <= total]) AS INTEGER) AS sales_score
FROM (SELECT *, (SELECT points FROM cuts) AS points FROM totals)
