-- Uses: exported_labels, clean_sparse_features
SELECT exported_labels.*,
    ecfc4.ids AS ecfc4_ids, ecfc4.counts::FLOAT[] AS ecfc4_values,
    ecfc6.ids AS ecfc6_ids, ecfc6.counts::FLOAT[] AS ecfc6_values,
    dfs8.ids AS dfs8_ids, dfs8.counts::FLOAT[] AS dfs8_values
FROM exported_labels
JOIN clean_sparse_features AS ecfc4 USING (compound_id)
JOIN clean_sparse_features AS ecfc6 USING (compound_id)
JOIN clean_sparse_features AS dfs8 USING (compound_id)
WHERE ecfc4.feature = 'ECFC4_clean' AND ecfc6.feature = 'ECFC6_clean'
    AND dfs8.feature = 'DFS8_clean'
