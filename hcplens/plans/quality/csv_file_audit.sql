SELECT l.feed, l.file_name,
       bool_or(line_no = 1 AND translate(
           regexp_replace(line_text, '^\x{FEFF}', ''),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       ) = CASE l.feed
           WHEN 'roster'
               THEN 'hcp_id,hcp_name,city,state,specialty,employment_type,status,join_date'
           WHEN 'sales' THEN 'hcp_id,week_start,our_brand_sales,competitor_brand_sales,channel'
           WHEN 'email' THEN 'hcp_id,transaction_id,event_date,activity_status,campaign_id'
           WHEN 'calls' THEN
               'hcp_id,call_date,record_type,planned_calls,actual_calls,call_purpose,call_quarter'
           WHEN 'kol' THEN 'hcp_id,event_id,event_type,event_date,title,venue'
       END) AS header_ok,
       count(*) FILTER (line_no <> 1 AND r.line_id IS NULL) AS blank_lines,
       count(r.line_id) AS records,
       count(*) FILTER (ragged) AS ragged_records,
       count(*) FILTER (unreadable) AS unreadable_records,
       count(r.line_id) FILTER (cells[1] IS NULL) AS missing_id_records
FROM csv_lines AS l LEFT JOIN {{csv_records}} AS r ON l.line_id = r.line_id
WHERE l.feed IN ('roster', 'sales', 'email', 'calls', 'kol')
GROUP BY l.feed, l.file_name
