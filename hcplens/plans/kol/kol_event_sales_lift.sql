WITH attended AS (
    SELECT hcp_id, event_id, min(event_date) AS event_date
    FROM kol_events
    WHERE hcp_id IS NOT NULL AND event_id IS NOT NULL
    GROUP BY hcp_id, event_id
)
SELECT hcp_id, event_id, event_date,
       round(coalesce(sum(our_brand_sales)
           FILTER (week_start - event_date BETWEEN -84 AND -1), 0), 2)
           AS sales_before,
       round(coalesce(sum(our_brand_sales) FILTER (week_start - event_date BETWEEN 0 AND 83), 0), 2)
           AS sales_after,
       round(sales_after - sales_before, 2) AS lift
FROM attended LEFT JOIN weekly_sales USING (hcp_id)
WHERE event_date - 84 >= (SELECT min(week_start) FROM weekly_sales)
  AND event_date + 83 <= (SELECT max(week_start) FROM weekly_sales)
GROUP BY hcp_id, event_id, event_date
