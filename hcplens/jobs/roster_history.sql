WITH steps AS (
    SELECT hcp_id, changed_at, is_removed IS NOT TRUE AS present, state, specialty,
           if(translate(status, 'ACTIVE', 'active') = 'active', 'Active', 'Terminated') AS status
    FROM roster_updates
    WHERE hcp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hcp_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT hcp_id, NULL, true, state, specialty, status FROM {{roster_canonical}}
), changes AS (
    SELECT * FROM steps
    WINDOW hcp AS (PARTITION BY hcp_id ORDER BY changed_at NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER hcp
         OR state IS DISTINCT FROM lag(state) OVER hcp
         OR specialty IS DISTINCT FROM lag(specialty) OVER hcp
         OR status IS DISTINCT FROM lag(status) OVER hcp
)
SELECT hcp_id, CAST(count(*) FILTER (present) OVER hcp AS INTEGER) AS version_no,
       state, specialty, status, changed_at AS valid_from, lead(changed_at) OVER hcp AS valid_to
FROM changes
WINDOW hcp AS (PARTITION BY hcp_id ORDER BY changed_at NULLS FIRST)
QUALIFY present
