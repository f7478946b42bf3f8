WITH held AS (
    SELECT hcp_id, territory_id
    FROM {{territory_moves}}
    WHERE valid_from <= (SELECT ref_date FROM {{as_of_bounds}})
      AND valid_until > (SELECT ref_date FROM {{as_of_bounds}})
), demand AS (
    SELECT territory_id, count(*) AS hcps, sum(planned_calls_12m) / 4 AS calls
    FROM {{active_entities}}
    LEFT JOIN held USING (hcp_id)
    LEFT JOIN {{calls_planned_12m}} USING (hcp_id)
    GROUP BY territory_id
), supply AS (
    SELECT territory_id, count(*) AS people,
           sum(quarterly_capacity) FILTER (quarterly_capacity > 0) AS calls
    FROM (SELECT DISTINCT * FROM sales_reps)
    GROUP BY territory_id
)
SELECT coalesce(demand.territory_id, supply.territory_id) AS territory_id,
       coalesce(hcps, 0) AS active_hcps, coalesce(people, 0) AS reps,
       CAST(coalesce(supply.calls, 0) AS BIGINT) AS capacity,
       coalesce(demand.calls, 0) AS planned_calls,
       planned_calls / nullif(capacity, 0) AS utilisation
FROM demand FULL JOIN supply ON demand.territory_id IS NOT DISTINCT FROM supply.territory_id
