-- Uses: all_sparse_entries, merge_assays
SELECT compound_id, feature, code, n
FROM all_sparse_entries SEMI JOIN merge_assays USING (dataset, compound_id)
