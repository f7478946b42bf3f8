SELECT line_id, cells[1] AS hcp_id,
       dates[2] AS week_start, numbers[3] AS our_brand_sales, numbers[4] AS competitor_brand_sales,
       cells[5] AS channel,
       ragged OR unreadable AS malformed
FROM {{csv_records}}
WHERE feed = 'sales' AND cells[1] IS NOT NULL
