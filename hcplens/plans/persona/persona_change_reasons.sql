WITH history AS (
    SELECT as_of_date, hcp_id, persona, sales_score AS s, email_engagement_score AS e,
           call_attainment_score AS c, kol_score AS k,
           [[s > 40, s >= 50, s > 79, s >= 80],
            [e > 20, e > 30, e >= 40, e >= 60, e > 79],
            [c > 30, c > 40, c >= 50, c > 79, c >= 80],
            [k > 0, k >= 20, k > 20, k >= 60, k > 79],
            [(tenure_days >= 180) IS TRUE]] AS passed
    FROM {{persona_quarterly_history}}
), moves AS (
    SELECT present.as_of_date, present.hcp_id, past.persona AS from_persona,
           present.persona AS to_persona, past.passed AS earlier, present.passed AS later,
           ['sales_score', 'email_engagement_score', 'call_attainment_score', 'kol_score',
            'tenure_days'] AS inputs
    FROM history AS present
    JOIN history AS past
      ON past.hcp_id = present.hcp_id
     AND past.as_of_date = CAST(date_trunc('quarter', present.as_of_date) AS DATE) - 1
    WHERE past.persona <> present.persona
)
SELECT as_of_date, hcp_id, from_persona, to_persona,
       coalesce(array_to_string([inputs[i] FOR i IN range(1, 6) IF later[i] > earlier[i]], ','), '')
           AS risen,
       coalesce(array_to_string([inputs[i] FOR i IN range(1, 6) IF later[i] < earlier[i]], ','), '')
           AS fallen
FROM moves
