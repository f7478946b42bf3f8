SELECT * EXCLUDE (total_our_sales_24m)
FROM {{persona_snapshots}}
WHERE as_of_date BETWEEN (SELECT min_week FROM {{as_of_bounds}})
                     AND (SELECT ref_date FROM {{as_of_bounds}})
