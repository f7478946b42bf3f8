WITH scores AS (
    SELECT as_of_date,
           unnest(['sales_score', 'email_engagement_score', 'call_attainment_score', 'kol_score'])
               AS score,
           unnest([sales_score, email_engagement_score, call_attainment_score, kol_score]) AS value
    FROM {{persona_quarterly_history}}
), shares AS (
    SELECT as_of_date, score, band, count(*) AS hcps, avg(value) AS mean_score,
           (count(*) FILTER (least(greatest(floor(value / 20), 0), 5) = band) + 0.5)
               / (count(*) + 3) AS share
    FROM (SELECT *, unnest(range(6)) AS band FROM scores)
    GROUP BY as_of_date, score, band
)
SELECT present.as_of_date, present.score, max(present.hcps) AS hcps,
       max(present.mean_score) AS mean_score,
       sum((present.share - past.share) * ln(present.share / past.share)) AS stability_index,
       stability_index > 0.1 AS drifted
FROM shares AS present
LEFT JOIN shares AS past
  ON past.score = present.score AND past.band = present.band
 AND past.as_of_date = CAST(date_trunc('quarter', present.as_of_date) AS DATE) - 1
GROUP BY 1, 2
