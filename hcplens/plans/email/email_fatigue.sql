WITH histories AS (
    SELECT hcp_id, count(*) AS mails, count(*) FILTER (opened) AS opened_mails,
           split(string_agg(if(opened, 'o', '-'), '' ORDER BY sent_at, transaction_id), 'o') AS runs
    FROM {{mail_summaries}}
    WHERE sent_at IS NOT NULL
    GROUP BY hcp_id
)
SELECT hcp_id, mails, opened_mails, list_max([length(run) FOR run IN runs]) AS longest_unopened_run,
       length(runs[-1]) AS current_unopened_run
FROM histories
