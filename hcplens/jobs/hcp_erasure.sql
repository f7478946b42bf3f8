WITH mentions AS (
    SELECT 'hcp_roster' AS table_name, hcp_id FROM hcp_roster
    UNION ALL SELECT 'weekly_sales', hcp_id FROM weekly_sales
    UNION ALL SELECT 'email_activity', hcp_id FROM email_activity
    UNION ALL SELECT 'field_calls', hcp_id FROM field_calls
    UNION ALL SELECT 'kol_events', hcp_id FROM kol_events
    UNION ALL SELECT 'removed', hcp_id FROM roster_updates
    QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY changed_at DESC, update_id DESC) = 1
        AND is_removed
), forms AS (
    SELECT *, translate(trim(hcp_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM mentions
), marked AS (
    SELECT *, (form IN (SELECT form FROM forms WHERE table_name = 'removed')) IS TRUE AS erased
    FROM forms
)
SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS erased_rows,
       count(DISTINCT form) FILTER (erased) AS erased_hcps,
       count(*) FILTER (NOT erased) AS rows_left,
       count(DISTINCT hcp_id) FILTER (NOT erased) AS ids_left
FROM {{input_row_counts}} LEFT JOIN marked USING (table_name)
GROUP BY table_name
