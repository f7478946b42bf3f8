WITH halves AS (
    SELECT hcp_id, ((SELECT max(week_start) FROM weekly_sales) - week_start) // 182 AS halves_ago,
           round(sum(coalesce(our_brand_sales, 0)), 2) AS ours,
           round(sum(coalesce(competitor_brand_sales, 0)), 2) AS theirs
    FROM weekly_sales
    GROUP BY 1, 2
    HAVING ours + theirs > 0
)
SELECT hcp_id, if(recent.ours > recent.theirs, 'won', 'lost') AS direction,
       earlier.ours / (earlier.ours + earlier.theirs) AS earlier_share,
       recent.ours / (recent.ours + recent.theirs) AS recent_share,
       round(recent.ours + recent.theirs, 2) AS recent_volume
FROM halves AS earlier JOIN halves AS recent USING (hcp_id)
WHERE earlier.halves_ago = 1 AND recent.halves_ago = 0
  AND sign(earlier.ours - earlier.theirs) * sign(recent.ours - recent.theirs) = -1
