WITH history AS (
    SELECT *, CAST(as_of_date + 1 + INTERVAL 3 MONTH AS DATE) - 1 AS next_end
    FROM {{persona_quarterly_history}}
), outcomes AS (
    SELECT as_of_date, persona, count(DISTINCT h.hcp_id) AS hcps,
           count(DISTINCT h.hcp_id) FILTER (our_brand_sales > 0) AS buying_hcps,
           round(coalesce(sum(our_brand_sales), 0), 2) AS next_quarter_sales
    FROM history AS h
    LEFT JOIN weekly_sales AS s
      ON s.hcp_id = h.hcp_id AND week_start > as_of_date AND week_start <= next_end
    WHERE next_end <= (SELECT max(week_start) + 6 FROM weekly_sales)
    GROUP BY ALL
)
SELECT *, next_quarter_sales / hcps AS sales_per_hcp,
       sales_per_hcp * sum(hcps) OVER quarter / nullif(sum(next_quarter_sales) OVER quarter, 0)
           AS sales_index
FROM outcomes
WINDOW quarter AS (PARTITION BY as_of_date)
