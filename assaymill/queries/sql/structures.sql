-- Uses: all_environments
SELECT dataset, compound_id, coalesce(string_agg(code, ' ' ORDER BY code), '') AS structure
FROM all_compounds
LEFT JOIN (FROM all_environments WHERE radius = 3) USING (dataset, compound_id)
GROUP BY ALL
