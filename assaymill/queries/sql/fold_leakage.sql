-- Uses: structures, assign_folds
SELECT 'mapping' AS kind, compound_id, 1::BIGINT AS n_compounds,
    list_sort(list(DISTINCT ((cluster_id % 3 + 3) % 3)::INT)) AS folds
FROM sdf_to_compounds JOIN cluster_mapping USING (compound_id)
WHERE cluster_id IS NOT NULL
GROUP BY compound_id
HAVING len(folds) > 1
UNION ALL
SELECT 'structure', min(compound_id), count(*), list_sort(list(DISTINCT fold))
FROM structures JOIN assign_folds USING (compound_id)
WHERE dataset = 'ChEMBL' AND fold IS NOT NULL
GROUP BY structure
HAVING count(DISTINCT fold) > 1
