SELECT * EXCLUDE (as_of_date) FROM {{persona_snapshots}} WHERE as_of_date = DATE '2024-12-31'
