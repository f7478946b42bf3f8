WITH joiners AS (
    SELECT specialty, min(week_start) AS first_bought,
           coalesce(min(week_start), (SELECT max(week_start) FROM weekly_sales)) - join_date AS days
    FROM {{roster_canonical}} AS r
    LEFT JOIN weekly_sales AS s ON s.hcp_id = r.hcp_id AND our_brand_sales > 0
    WHERE join_date BETWEEN (SELECT min(week_start) FROM weekly_sales)
                        AND (SELECT max(week_start) FROM weekly_sales)
    GROUP BY r.hcp_id, specialty, join_date
), weeks AS (
    SELECT specialty, CAST(greatest(days, 0) // 7 AS INTEGER) AS tenure_week, count(*) AS leaving,
           count(first_bought) AS first_buyers
    FROM joiners
    GROUP BY ALL
), at_risk AS (
    SELECT specialty, tenure_week,
           CAST(sum(leaving) OVER (PARTITION BY specialty ORDER BY tenure_week DESC) AS BIGINT)
               AS waiting_hcps,
           first_buyers
    FROM weeks
)
SELECT *, 1 - product(1 - first_buyers / waiting_hcps)
              OVER (PARTITION BY specialty ORDER BY tenure_week) AS share_bought
FROM at_risk
