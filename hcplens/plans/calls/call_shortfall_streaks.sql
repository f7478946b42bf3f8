WITH flagged AS (
    SELECT *, 4 * TRY_CAST(call_quarter[:4] AS INTEGER) + TRY_CAST(call_quarter[7] AS INTEGER) AS n
    FROM {{calls_quarter_attainment}}
    WHERE flag_below_70pct AND regexp_full_match(call_quarter, '[0-9]{4}-Q[1-4]')
), starts AS (
    SELECT *, lag(n) OVER (PARTITION BY hcp_id ORDER BY n) IS DISTINCT FROM n - 1 AS is_start
    FROM flagged
), streaks AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY hcp_id ORDER BY n) AS streak FROM starts
)
SELECT hcp_id, min(call_quarter) AS first_quarter, max(call_quarter) AS last_quarter,
       CAST(count(*) AS INTEGER) AS quarters,
       sum(planned_calls_quarter) AS planned_calls, sum(actual_calls_quarter) AS actual_calls
FROM streaks
GROUP BY hcp_id, streak
HAVING count(*) >= 2
