SELECT table_name AS stage, row_count FROM {{input_row_counts}}
UNION ALL SELECT 'roster_canonical', count(*) FROM {{roster_canonical}}
UNION ALL SELECT 'email_dedup', count(*) FROM {{email_dedup}}
UNION ALL SELECT 'email_txn_rollup', count(*) FROM {{email_txn_rollup}}
UNION ALL SELECT 'calls_quarter_attainment', count(*) FROM {{calls_quarter_attainment}}
UNION ALL SELECT 'email_engagement_24m', count(*) FROM {{email_engagement_24m}}
UNION ALL SELECT 'kol_features_24m', count(*) FROM {{kol_features_24m}}
UNION ALL SELECT 'feature_table', count(*) FROM {{feature_table}}
UNION ALL SELECT 'persona_output', count(*) FROM {{persona_output}}
