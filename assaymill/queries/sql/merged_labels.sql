-- Uses: process_assays, sdf_to_compounds
SELECT compound_id, assay_id, label
FROM process_assays SEMI JOIN sdf_to_compounds USING (compound_id)
WHERE label IS NOT NULL
