SELECT hcp_id, coalesce(kol_count_24m, 0) AS kol_count_24m, coalesce(kol_score, 0) AS kol_score
FROM {{roster_canonical}} LEFT JOIN {{kol_features_24m}} USING (hcp_id)
