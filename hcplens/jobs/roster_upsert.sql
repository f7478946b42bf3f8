WITH winners AS (
    SELECT * FROM roster_updates
    WHERE hcp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT hcp_id, hcp_name, city, state, specialty,
       if(translate(employment_type, 'PERMANT', 'permant') = 'permanent', 'Permanent', 'Temporary')
           AS employment_type,
       if(translate(status, 'ACTIVE', 'active') = 'active', 'Active', 'Terminated') AS status,
       join_date, update_id AS last_update_id
FROM winners
WHERE is_removed IS NOT TRUE
UNION ALL
SELECT *, NULL FROM {{roster_canonical}} ANTI JOIN winners USING (hcp_id)
