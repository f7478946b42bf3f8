SELECT 'hcp_roster' AS table_name, count(*) AS row_count FROM hcp_roster
UNION ALL SELECT 'weekly_sales', count(*) FROM weekly_sales
UNION ALL SELECT 'email_activity', count(*) FROM email_activity
UNION ALL SELECT 'field_calls', count(*) FROM field_calls
UNION ALL SELECT 'kol_events', count(*) FROM kol_events
