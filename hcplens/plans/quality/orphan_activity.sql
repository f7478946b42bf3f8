WITH mentions AS (
    SELECT 'weekly_sales' AS table_name, hcp_id FROM weekly_sales
    UNION ALL SELECT 'email_activity', hcp_id FROM email_activity
    UNION ALL SELECT 'field_calls', hcp_id FROM field_calls
    UNION ALL SELECT 'kol_events', hcp_id FROM kol_events
), orphans AS (
    SELECT table_name, hcp_id, count(*) AS row_count
    FROM mentions ANTI JOIN hcp_roster USING (hcp_id)
    GROUP BY table_name, hcp_id
)
SELECT table_name, o.hcp_id, row_count, min(r.hcp_id) AS likely_hcp_id
FROM orphans AS o
LEFT JOIN hcp_roster AS r
  ON translate(trim(r.hcp_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(o.hcp_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
