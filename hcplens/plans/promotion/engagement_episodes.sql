WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY hcp_id ORDER BY day, kind) AS gap FROM {{touches}}
), episodes AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30)
           OVER (PARTITION BY hcp_id ORDER BY day, kind)
                  AS episode
    FROM gaps
)
SELECT hcp_id, CAST(episode AS INTEGER) AS episode_no, min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (kind = 'call') AS call_touches,
       count(*) FILTER (kind = 'email') AS email_touches,
       count(*) FILTER (kind = 'kol') AS kol_touches
FROM episodes
GROUP BY hcp_id, episode
