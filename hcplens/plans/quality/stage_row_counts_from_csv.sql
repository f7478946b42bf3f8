-- The typed feeds take the names of the five tables, so the same statement counts them.
WITH hcp_roster AS MATERIALIZED (
    SELECT * EXCLUDE (line_id, malformed) FROM {{ingest_roster_csv}}
), weekly_sales AS MATERIALIZED (
    SELECT * EXCLUDE (line_id, malformed) FROM {{ingest_sales_csv}}
), email_activity AS MATERIALIZED (
    SELECT * EXCLUDE (line_id, malformed) FROM {{ingest_email_csv}}
), field_calls AS MATERIALIZED (
    SELECT * EXCLUDE (line_id, malformed) FROM {{ingest_calls_csv}}
), kol_events AS MATERIALIZED (
    SELECT * EXCLUDE (line_id, malformed) FROM {{ingest_kol_csv}}
), damage AS (
    SELECT stage, count(line_id) FILTER (cells[1] IS NULL) AS rejected_records,
           count(cells[1]) FILTER (ragged OR unreadable) AS malformed_records
    FROM (
        VALUES ('roster', 'hcp_roster'), ('sales', 'weekly_sales'), ('email', 'email_activity'),
               ('calls', 'field_calls'), ('kol', 'kol_events')
    ) AS feeds (feed, stage)
    LEFT JOIN {{csv_records}} USING (feed)
    GROUP BY stage
)
SELECT * FROM {{stage_row_counts}} LEFT JOIN damage USING (stage)
