SELECT min(week_start) AS min_week, max(week_start) AS max_week FROM weekly_sales
