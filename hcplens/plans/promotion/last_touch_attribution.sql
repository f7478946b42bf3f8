WITH sold AS (
    SELECT row_number() OVER () AS row_no, * FROM weekly_sales WHERE week_start IS NOT NULL
), credited AS (
    SELECT week_start, our_brand_sales, kind, week_start - day AS lag_days
    FROM sold
    LEFT JOIN {{touches}} AS t ON t.hcp_id = sold.hcp_id AND week_start - day BETWEEN 1 AND 30
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY day DESC, list_position(['kol', 'call', 'email'], kind)
    ) = 1
)
SELECT CAST(date_trunc('month', week_start) AS DATE) AS month_start,
       coalesce(kind, 'none') AS touch_kind, count(*) AS sales_rows,
       round(sum(coalesce(our_brand_sales, 0)), 2) AS our_sales, avg(lag_days) AS avg_lag_days
FROM credited
GROUP BY 1, 2
