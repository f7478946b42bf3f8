SELECT CAST(unnest(generate_series(min_week, max_week, INTERVAL 7 DAY)) AS DATE) AS week_start
FROM {{sales_week_range}}
