SELECT activity_id, compound_id, assay_id, standard_type, standard_relation,
    standard_value, standard_units, activity_comment,
    assay_type, confidence_score, target_id, organism
FROM activities
LEFT JOIN assays USING (assay_id)
LEFT JOIN targets USING (target_id)
