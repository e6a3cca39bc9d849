-- Uses: sparse_vocabulary
SELECT compound_id, feature || '_clean' AS feature,
    coalesce(list(idx ORDER BY idx) FILTER (idx >= 0), []) AS ids,
    coalesce(list(n ORDER BY idx) FILTER (idx >= 0), []) AS counts,
    (SELECT count(v.idx) FROM sparse_vocabulary AS v WHERE v.feature = grid.feature) AS width
FROM (
    SELECT compound_id, unnest(['ECFC4', 'ECFC6', 'DFS8']) AS feature FROM merge_assays
) AS grid
LEFT JOIN sparse_entries USING (compound_id, feature)
LEFT JOIN sparse_vocabulary USING (feature, code)
GROUP BY compound_id, grid.feature
