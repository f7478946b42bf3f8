WITH cells AS (
    SELECT 'hcp_roster' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM hcp_roster)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weekly_sales', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM weekly_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'email_activity', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM email_activity)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'field_calls', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM field_calls)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'kol_events', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM kol_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(DISTINCT if(data_type <> 'VARCHAR' AND cell = '-0.0', '0.0', cell)) AS distinct_count,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
       CAST(max(length(cell)) FILTER (data_type = 'VARCHAR') AS INTEGER) AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('hcp_roster', 'weekly_sales', 'email_activity', 'field_calls', 'kol_events')
GROUP BY table_name, column_name
