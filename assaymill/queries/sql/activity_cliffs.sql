-- Uses: relatives, process_assays
SELECT a.assay_id, a.compound_id AS active_id, i.compound_id AS inactive_id, similarity,
    a.p_median AS active_potency, i.p_median AS inactive_potency
FROM relatives
JOIN process_assays AS a USING (compound_id)
JOIN process_assays AS i ON i.compound_id = relative_id AND i.assay_id = a.assay_id
WHERE a.label = 1 AND i.label = -1
