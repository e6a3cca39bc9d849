-- Uses: merge_assays, assign_folds
SELECT compound_id, fold, label_ids, label_values
FROM merge_assays JOIN assign_folds USING (compound_id)
WHERE fold IS NOT NULL
