WITH RECURSIVE people AS (
    SELECT hcp_id, city, join_date,
           translate(hcp_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ .,-', 'abcdefghijklmnopqrstuvwxyz')
               AS name
    FROM hcp_roster
    WHERE hcp_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.hcp_id AS source, b.hcp_id AS target
    FROM people AS a JOIN people AS b ON a.name = b.name
    WHERE a.name <> '' AND (a.city = b.city OR a.join_date = b.join_date)
), reachable AS (
    SELECT hcp_id, hcp_id AS reached FROM people
    UNION
    SELECT hcp_id, target FROM reachable JOIN links ON reached = source
)
SELECT hcp_id, min(reached) AS master_hcp_id, count(DISTINCT reached) AS cluster_size
FROM reachable
GROUP BY hcp_id
