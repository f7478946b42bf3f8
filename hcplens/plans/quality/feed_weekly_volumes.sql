WITH dated AS (
    SELECT 'weekly_sales' AS table_name, 'rows' AS series, 2 AS lag_weeks, week_start AS day,
           to_json(t) AS content, NULL AS event
    FROM weekly_sales AS t
    UNION ALL
    SELECT 'email_activity', 'rows', 0, CAST(event_date AS DATE), to_json(t), NULL
    FROM email_activity AS t
    UNION ALL
    SELECT 'field_calls', if(lower(trim(record_type, ' ')) = 'planned', 'plans', 'visits'), 0,
           call_date, to_json(t), NULL
    FROM field_calls AS t
    UNION ALL
    SELECT 'kol_events', 'events', 3, event_date, to_json(t), [event_id] FROM kol_events AS t
), counted AS MATERIALIZED (
    SELECT table_name, series, lag_weeks,
           CAST(date_trunc(if(series = 'plans', 'quarter', 'week'), day) AS DATE) AS period,
           count(*) AS row_count, count(*) - count(DISTINCT content) AS repeated_rows,
           if(any_value(series) = 'events', count(DISTINCT event), count(*)) AS volume,
           max(day) AS last_day
    FROM dated
    WHERE day IS NOT NULL
    GROUP BY table_name, series, lag_weeks, period
), calendar AS (
    SELECT table_name, series, lag_weeks, max(period) AS last_period,
           CAST(unnest(generate_series(
               min(period), (SELECT max(last_day) FROM counted),
               if(series = 'plans', INTERVAL 3 MONTH, INTERVAL 7 DAY)
           )) AS DATE) AS period
    FROM counted
    GROUP BY table_name, series, lag_weeks
), baselines AS (
    SELECT table_name, series, period, median(volume) AS usual_volume,
           median(repeated_rows / row_count) AS usual_share
    FROM (
        SELECT table_name, series, calendar.period, volume, repeated_rows, row_count
        FROM calendar JOIN counted USING (table_name, series)
        WHERE counted.period < calendar.period
        QUALIFY row_number() OVER (
            PARTITION BY table_name, series, calendar.period ORDER BY counted.period DESC
        ) <= 14
    )
    GROUP BY ALL
    HAVING count(*) >= 4
), judged AS MATERIALIZED (
    SELECT table_name, series, lag_weeks, period, last_period, last_day, usual_volume,
           coalesce(row_count, 0) AS n_rows, coalesce(repeated_rows, 0) AS n_repeats,
           coalesce(volume, 0) AS n_units,
           (sqrt(n_units) - sqrt(usual_volume)) / sqrt(4 + 0.04 * usual_volume) AS surprise,
           n_rows * if(usual_share < 0.1, 0.1, usual_share) AS usual_repeats,
           (sqrt(n_repeats) - sqrt(usual_repeats)) / sqrt(4 + 0.04 * usual_repeats) AS repetition
    FROM calendar
    LEFT JOIN counted USING (table_name, series, lag_weeks, period)
    LEFT JOIN baselines USING (table_name, series, period)
), timed AS (
    SELECT *, (
        SELECT CAST(date_trunc('week', max(last_day) + 1) AS DATE) - 1
        FROM judged
        WHERE series <> 'plans' AND (surprise < -1) IS NOT TRUE
    ) - 7 * lag_weeks AS due
    FROM judged
)
SELECT table_name, series, CAST(date_trunc('week', period) AS DATE) AS week_start,
       n_rows AS row_count, n_repeats AS repeated_rows, n_units AS volume, usual_volume,
       CASE WHEN surprise < -1 AND (period < last_period OR period <= due) THEN 'low'
            WHEN surprise > 1 OR repetition > 1 THEN 'high' END AS alert
FROM timed
WHERE period <= greatest(last_period, due)
