-- Follows the probability mass step by step instead of solving for it.
WITH RECURSIVE timeline AS (
    SELECT kind, lag(kind) OVER history AS earlier, lead(kind) OVER history AS later
    FROM (
        SELECT * FROM {{touches}}
        UNION
        SELECT hcp_id, week_start, 'won' FROM weekly_sales
        WHERE hcp_id IS NOT NULL AND week_start IS NOT NULL AND our_brand_sales > 0
    )
    WINDOW history AS (
        PARTITION BY hcp_id ORDER BY day, list_position(['won', 'email', 'call', 'kol'], kind)
    )
), chances AS MATERIALIZED (
    SELECT source, target, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
    FROM (
        SELECT kind AS source, coalesce(later, 'lost') AS target FROM timeline WHERE kind <> 'won'
        UNION ALL
        SELECT 'start', kind FROM timeline WHERE kind <> 'won' AND coalesce(earlier, 'won') = 'won'
    )
    GROUP BY source, target
), walk AS (
    SELECT unnest(['none', 'call', 'email', 'kol']) AS removed, 'start' AS state, 1::DOUBLE AS mass
    UNION ALL
    SELECT removed, target, sum(mass * chance)
    FROM walk JOIN chances ON source = state
    WHERE target <> removed AND mass > 1e-18
    GROUP BY removed, target
), outcomes AS (
    SELECT removed, coalesce(sum(mass) FILTER (state = 'won'), 0) AS won FROM walk GROUP BY removed
), compared AS (
    SELECT removed AS touch_kind,
           (SELECT CAST(coalesce(sum(moves), 0) AS BIGINT) FROM chances WHERE source = removed)
               AS touches,
           (SELECT won FROM outcomes WHERE removed = 'none') AS win_probability,
           won AS win_probability_without
    FROM outcomes
    WHERE removed <> 'none'
)
SELECT *, 1 - win_probability_without / nullif(win_probability, 0) AS removal_effect FROM compared
