SELECT hcp_id, hcp_name, city, state, specialty,
       CASE WHEN bool_or(translate(employment_type, 'PERMANT', 'permant') = 'permanent') OVER hcp
            THEN 'Permanent' ELSE 'Temporary' END AS employment_type,
       CASE WHEN bool_or(translate(status, 'ACTIVE', 'active') = 'active') OVER hcp
            THEN 'Active' ELSE 'Terminated' END AS status,
       join_date
FROM hcp_roster
WHERE hcp_id IS NOT NULL
WINDOW hcp AS (PARTITION BY hcp_id)
QUALIFY row_number() OVER (
    PARTITION BY hcp_id
    ORDER BY join_date NULLS LAST, hcp_name NULLS LAST, city NULLS LAST, state NULLS LAST,
             specialty NULLS LAST
) = 1
