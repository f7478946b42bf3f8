WITH weekly AS (
    SELECT hcp_id, week_start, round(sum(our_brand_sales), 2) AS week_sales
    FROM weekly_sales
    WHERE hcp_id IS NOT NULL AND week_start IS NOT NULL AND our_brand_sales IS NOT NULL
    GROUP BY hcp_id, week_start
), centres AS (
    SELECT hcp_id, median(week_sales) AS median_sales FROM weekly GROUP BY hcp_id
), spreads AS (
    SELECT hcp_id, median(abs(week_sales - median_sales)) AS median_deviation
    FROM weekly JOIN centres USING (hcp_id)
    GROUP BY hcp_id
)
SELECT *, 0.6745 * (week_sales - median_sales) / median_deviation AS robust_z
FROM weekly JOIN centres USING (hcp_id) JOIN spreads USING (hcp_id)
WHERE median_deviation > 0 AND abs(robust_z) > 3.5
