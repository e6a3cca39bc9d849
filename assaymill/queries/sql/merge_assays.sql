-- Uses: merged_labels
SELECT compound_id, dataset, n_atoms,
    list(assay_id ORDER BY assay_id) AS label_ids,
    list(label ORDER BY assay_id) AS label_values,
    (count(*) FILTER (label = 1))::INT AS n_active,
    (count(*) FILTER (label = -1))::INT AS n_inactive
FROM sdf_to_compounds JOIN merged_labels USING (compound_id)
GROUP BY ALL
