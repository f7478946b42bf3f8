SELECT feed, count(cells[1]) AS accepted_records,
       count(cells[1]) FILTER (ragged OR unreadable) AS malformed_records,
       count(*) - count(cells[1]) AS rejected_records,
       max(if(feed = 'email', CAST(times[3] AS DATE), dates[strpos(layout, 'd')]))
           FILTER (cells[1] IS NOT NULL) AS latest_date
FROM {{csv_records}}
GROUP BY feed
