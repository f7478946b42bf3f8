SELECT *, concat_ws(',',
    CASE WHEN hcp_id IS NULL THEN 'missing_id' END,
    CASE WHEN call_date IS NULL THEN 'missing_date' END,
    CASE WHEN coalesce(record_type, '') NOT IN ('Planned', 'Actual') THEN 'unknown_type' END,
    CASE WHEN CASE record_type WHEN 'Planned' THEN planned_calls WHEN 'Actual' THEN actual_calls
                               ELSE 0 END IS NULL THEN 'missing_measure' END,
    CASE WHEN CASE record_type WHEN 'Planned' THEN actual_calls WHEN 'Actual' THEN planned_calls
                               END IS NOT NULL THEN 'stray_measure' END,
    CASE WHEN least(planned_calls, actual_calls) < 0 THEN 'negative_measure' END,
    CASE WHEN call_quarter IS NULL THEN 'missing_quarter' END,
    CASE WHEN call_quarter <> year(call_date) || '-Q' || quarter(call_date)
        THEN 'quarter_mismatch' END
) AS problems
FROM field_calls
WHERE problems <> ''
