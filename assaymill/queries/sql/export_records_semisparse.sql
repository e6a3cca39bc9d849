-- Uses: exported_labels, clean_semisparse_features, semisparse_features
SELECT exported_labels.*,
    cats.ids AS cats2d_ids, cats.amounts::FLOAT[] AS cats2d_values,
    entropies.ids AS shed_ids, entropies.amounts::FLOAT[] AS shed_values,
    pubchem::BIGINT[] AS pubchem_ids,
    maccs_fp::BIGINT[] AS maccs_fp_ids,
    rdkit_fp::BIGINT[] AS rdkit_fp_ids
FROM exported_labels
JOIN semisparse_features USING (compound_id)
JOIN clean_semisparse_features AS cats USING (compound_id)
JOIN clean_semisparse_features AS entropies USING (compound_id)
WHERE cats.feature = 'CATS2D_clean' AND entropies.feature = 'SHED_clean'
