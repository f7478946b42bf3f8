-- Every record's cells as text and under each reading; a feed picks its columns by position.
WITH split AS (
    SELECT line_id, feed, file_name,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '\"', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)]
                AS cells
    FROM csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), typed AS (
    SELECT *,
           [if(regexp_full_match(cell, '\d{4}-\d\d-\d\d'), TRY_CAST(cell AS DATE), NULL)
            FOR cell IN cells] AS dates,
           [if(regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
               TRY_CAST(cell AS TIMESTAMP), NULL) FOR cell IN cells] AS times,
           [if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
               TRY_CAST(cell AS DOUBLE), NULL) FOR cell IN cells] AS numbers,
           CASE feed WHEN 'roster' THEN 'sssssssd' WHEN 'sales' THEN 'sdnns' WHEN 'email'
               THEN 'sstss'
                     WHEN 'calls' THEN 'sdsnnss' WHEN 'kol' THEN 'sssdss' END AS layout
    FROM split
)
SELECT *, len(cells) <> length(layout) AS ragged,
       list_bool_or([
           cells[i] IS NOT NULL AND CASE layout[i] WHEN 'd' THEN dates[i] IS NULL
                                                   WHEN 't' THEN times[i] IS NULL
                                                   WHEN 'n' THEN numbers[i] IS NULL
                                                   ELSE false END
           FOR i IN generate_series(1, length(layout))
       ]) AS unreadable
FROM typed
WHERE layout IS NOT NULL
