WITH extremes AS (
    SELECT min(week_start) AS min_week,
           max(week_start) AS max_week,
           (SELECT max(event_date) FROM kol_events) AS max_kol_date
    FROM weekly_sales
), anchored AS (
    SELECT *, CASE WHEN max_week IS NULL THEN current_date
                   WHEN max_kol_date > max_week THEN max_kol_date
                   ELSE max_week END AS ref_date
    FROM extremes
)
SELECT *,
       CAST(ref_date - INTERVAL 24 MONTH AS DATE) AS start_24m,
       CAST(ref_date - INTERVAL 12 MONTH AS DATE) AS start_12m,
       CAST(coalesce((max_week - min_week) // 7 + 1, 0) AS INTEGER) AS calendar_weeks
FROM anchored
