-- Uses: descriptor_vocabulary
SELECT compound_id, feature || '_clean' AS feature,
    coalesce(list(idx ORDER BY idx) FILTER (idx >= 0), []) AS ids,
    coalesce(list(amount ORDER BY idx) FILTER (idx >= 0), []) AS amounts,
    (SELECT count(v.idx) FROM descriptor_vocabulary AS v WHERE v.feature = grid.feature)
        AS width
FROM (
    SELECT DISTINCT compound_id, unnest(['dense', 'sparse']) AS feature
    FROM plugin_descriptors
) AS grid
LEFT JOIN descriptor_entries USING (compound_id, feature)
LEFT JOIN descriptor_vocabulary USING (feature, feature_key)
GROUP BY compound_id, grid.feature
