WITH trials AS (
    SELECT DISTINCT hcp_id, quarter_start, arm
    FROM call_experiment
    WHERE hcp_id IS NOT NULL AND arm IN ('More', 'Fewer')
      AND quarter_start <= (SELECT max(week_start) FROM weekly_sales)
), outcomes AS (
    SELECT quarter_start, arm,
           (SELECT round(coalesce(sum(our_brand_sales), 0), 2) FROM weekly_sales
            WHERE hcp_id = trials.hcp_id AND week_start >= quarter_start
              AND week_start < quarter_start + INTERVAL 3 MONTH) AS sales,
           (SELECT round(coalesce(sum(our_brand_sales), 0), 2) FROM weekly_sales
            WHERE hcp_id = trials.hcp_id AND week_start < quarter_start
              AND week_start >= quarter_start - INTERVAL 3 MONTH) AS baseline,
           (SELECT coalesce(sum(actual_calls), 0) FROM field_calls
            WHERE hcp_id = trials.hcp_id AND record_type = 'Actual' AND call_date >= quarter_start
              AND call_date < quarter_start + INTERVAL 3 MONTH) AS calls
    FROM trials
), adjusted AS (
    SELECT *, sales - baseline * if(
        min(baseline) OVER quarter < max(baseline) OVER quarter,
        regr_slope(sales, baseline) OVER quarter, 0
    ) AS rest
    FROM outcomes
    WINDOW quarter AS (PARTITION BY quarter_start)
)
SELECT quarter_start,
       count(*) FILTER (arm = 'More') AS more_hcps, count(*) FILTER (arm = 'Fewer') AS fewer_hcps,
       avg(calls) FILTER (arm = 'More') - avg(calls) FILTER (arm = 'Fewer') AS extra_calls,
       avg(sales) FILTER (arm = 'More') - avg(sales) FILTER (arm = 'Fewer') AS extra_sales,
       avg(rest) FILTER (arm = 'More') - avg(rest) FILTER (arm = 'Fewer') AS adjusted_extra_sales,
       sqrt(var_samp(rest) FILTER (arm = 'More') / more_hcps
            + var_samp(rest) FILTER (arm = 'Fewer') / fewer_hcps) AS standard_error
FROM adjusted
GROUP BY quarter_start
