-- DuckDB's levenshtein counts bytes, so the single edit is spelled out over code points.
WITH people AS (
    SELECT hcp_id, city, specialty,
           translate(hcp_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ .,-', 'abcdefghijklmnopqrstuvwxyz')
               AS name
    FROM {{roster_canonical}}
)
SELECT a.hcp_id AS hcp_id_a, b.hcp_id AS hcp_id_b,
       CAST(a.name <> b.name AS INTEGER) AS edit_distance
FROM people AS a
JOIN people AS b ON a.city = b.city AND a.specialty = b.specialty AND a.hcp_id < b.hcp_id
WHERE a.name <> '' AND b.name <> '' AND abs(length(a.name) - length(b.name)) <= 1
  AND list_bool_or([
      left(a.name, i - 1) = left(b.name, i - 1) AND (
          substr(a.name, i + 1) = substr(b.name, i + 1)
          OR substr(a.name, i + 1) = substr(b.name, i)
          OR substr(a.name, i) = substr(b.name, i + 1))
      FOR i IN generate_series(1, length(a.name) + 1)
  ])
