-- Scores and personas with closed windows, at every quarter end of the data and at the end of 2024.
WITH days AS (
    SELECT CAST(unnest(generate_series(min_week, ref_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM {{as_of_bounds}}
), snapshots AS (
    SELECT day FROM days WHERE quarter(day) <> quarter(day + 1) UNION SELECT DATE '2024-12-31'
), members AS (
    SELECT *, as_of_date - INTERVAL 24 MONTH AS start_24m, as_of_date - INTERVAL 12 MONTH
           AS start_12m
    FROM (
        SELECT hcp_id, join_date, unnest((SELECT list(day) FROM snapshots)) AS as_of_date
        FROM {{roster_canonical}}
    )
    WHERE join_date IS NULL OR join_date <= as_of_date
), sold AS (
    SELECT hcp_id, as_of_date, round(sum(our_brand_sales), 2) AS amount
    FROM members JOIN weekly_sales USING (hcp_id)
    WHERE week_start BETWEEN start_24m AND as_of_date
    GROUP BY ALL
), mailed AS (
    SELECT hcp_id, as_of_date, count(*) FILTER (activity_status = 'Opened') AS opened,
           count(*) FILTER (activity_status = 'Delivered') AS delivered
    FROM members JOIN email_activity USING (hcp_id)
    WHERE CAST(event_date AS DATE) BETWEEN start_24m AND as_of_date
    GROUP BY ALL
), called AS (
    SELECT hcp_id, as_of_date,
           coalesce(sum(planned_calls) FILTER (record_type = 'Planned'), 0) AS planned,
           coalesce(sum(actual_calls) FILTER (record_type = 'Actual'), 0) AS actual
    FROM members JOIN field_calls USING (hcp_id)
    WHERE call_date BETWEEN start_12m AND as_of_date
    GROUP BY ALL
), attended AS (
    SELECT hcp_id, as_of_date, least(20 + 20 * count(*), 100) AS points
    FROM members JOIN kol_events USING (hcp_id)
    WHERE event_date BETWEEN start_24m AND as_of_date
    GROUP BY ALL
), measures AS (
    SELECT as_of_date, hcp_id, coalesce(amount, 0) AS total,
           if(delivered > 0, 100 * opened / delivered, if(opened > 0, 100, 0)) AS e,
           if(planned <> 0, 100 * actual / planned, if(actual > 0, 100, 0)) AS c,
           CAST(coalesce(points, 0) AS INTEGER) AS k,
           CAST(as_of_date - join_date AS INTEGER) AS tenure_days
    FROM members
    LEFT JOIN sold USING (hcp_id, as_of_date)
    LEFT JOIN mailed USING (hcp_id, as_of_date)
    LEFT JOIN called USING (hcp_id, as_of_date)
    LEFT JOIN attended USING (hcp_id, as_of_date)
), cuts AS (
    SELECT as_of_date,
           [sorted[CAST(ceil(len(sorted) * n / 5) AS INTEGER)] FOR n IN [1, 2, 3, 4]] AS points
    FROM (SELECT as_of_date, list(total ORDER BY total) AS sorted FROM measures GROUP BY as_of_date)
), scores AS (
    SELECT *, CAST(20 + 20 * len([cut FOR cut IN points IF cut <= total]) AS INTEGER) AS s
    FROM measures JOIN cuts USING (as_of_date)
)
SELECT as_of_date, hcp_id, total AS total_our_sales_24m, s AS sales_score,
       e AS email_engagement_score, c AS call_attainment_score, k AS kol_score, tenure_days,
       CASE WHEN tenure_days < 180 THEN 'Unknown'
            WHEN s >= 80 AND e >= 60 AND c >= 80 AND k >= 60 THEN 'High Performer'
            WHEN s >= 50 AND e >= 40 AND c >= 50 AND k >= 20 AND greatest(s, e, c, k) <= 79
                THEN 'Growth Potential'
            WHEN (s <= 40)::INTEGER + (e <= 30)::INTEGER + (c <= 40)::INTEGER
                + (k = 0)::INTEGER >= 2
                THEN 'At Risk'
            ELSE 'Unknown' END AS persona
FROM scores
