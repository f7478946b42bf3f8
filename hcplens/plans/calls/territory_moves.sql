-- The period in which each assignment holds; of several on one day, the last one counts.
SELECT hcp_id, territory_id, valid_from,
       lead(valid_from, 1, DATE 'infinity') OVER (PARTITION BY hcp_id ORDER BY valid_from)
           AS valid_until
FROM (
    SELECT * FROM territory_assignments
    WHERE hcp_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hcp_id, valid_from ORDER BY assignment_id DESC) = 1
)
