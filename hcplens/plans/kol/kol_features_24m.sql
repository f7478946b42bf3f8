SELECT hcp_id, count(*) AS kol_count_24m, max(event_date) AS last_kol_event_date,
       CAST(least(20 + 20 * count(*), 100) AS INTEGER) AS kol_score
FROM kol_events
WHERE hcp_id IS NOT NULL AND event_date >= (SELECT start_24m FROM {{as_of_bounds}})
GROUP BY hcp_id
