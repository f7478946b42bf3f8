WITH history AS (SELECT * FROM {{persona_quarterly_history}})
SELECT present.as_of_date, past.persona AS from_persona, present.persona AS to_persona,
       count(*) AS hcps,
       count(*) / sum(count(*)) OVER (PARTITION BY present.as_of_date, past.persona)
           AS share_of_from
FROM history AS present
LEFT JOIN history AS past
  ON past.hcp_id = present.hcp_id
 AND past.as_of_date = CAST(date_trunc('quarter', present.as_of_date) AS DATE) - 1
WHERE present.as_of_date
      >= (SELECT date_trunc('quarter', min(week_start)) + INTERVAL 3 MONTH FROM weekly_sales)
GROUP BY 1, 2, 3
