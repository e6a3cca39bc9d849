-- Uses: sparse_entries
SELECT compound_id, feature,
    coalesce(list(code ORDER BY code) FILTER (n > 0), []) AS codes,
    coalesce(list(n ORDER BY code) FILTER (n > 0), []) AS counts
FROM (SELECT compound_id, unnest(['ECFC4', 'ECFC6', 'DFS8']) AS feature FROM merge_assays)
LEFT JOIN sparse_entries USING (compound_id, feature)
GROUP BY ALL
