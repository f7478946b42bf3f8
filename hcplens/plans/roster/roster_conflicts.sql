WITH cells AS (
    SELECT hcp_id,
           unnest(['hcp_name', 'city', 'state', 'specialty', 'employment_type', 'status',
                   'join_date']) AS attribute,
           unnest([hcp_name, city, state, specialty,
                   translate(employment_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz'),
                   translate(status, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   strftime(join_date, '%Y-%m-%d')]) AS cell
    FROM hcp_roster
    WHERE hcp_id IS NOT NULL
)
SELECT hcp_id, attribute, count(DISTINCT cell) AS distinct_values,
       min(cell) AS lowest_value, max(cell) AS highest_value
FROM cells
GROUP BY hcp_id, attribute
HAVING count(DISTINCT cell) > 1
