WITH series AS (
    SELECT hcp_id, (week_start - DATE '2020-01-06') / 7 AS week_no,
           round(sum(our_brand_sales), 2) AS amount
    FROM {{sales_skeleton_filled}}
    WHERE in_tenure AND week_start >= (SELECT start_24m FROM {{as_of_bounds}})
    GROUP BY hcp_id, week_start
)
SELECT hcp_id, count(*) AS weeks, count(*) FILTER (amount > 0) AS buying_weeks,
       avg(amount) AS avg_weekly_sales, stddev_samp(amount) AS sales_volatility,
       CASE WHEN count(*) > 1 THEN regr_slope(amount, week_no) END AS weekly_trend
FROM series
GROUP BY hcp_id
