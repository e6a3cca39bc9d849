-- Uses: all_compounds
SELECT dataset, compound_id, n_atoms, n_bonds, revision, library_name, purity
FROM all_compounds
LEFT JOIN (
    SELECT 'screen' AS dataset, substance_id AS record_id, library_name, purity
    FROM screen_compounds
) USING (dataset, record_id)
