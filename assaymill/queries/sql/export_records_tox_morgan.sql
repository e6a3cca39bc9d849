-- Uses: exported_labels, morgan_features
SELECT exported_labels.*,
    morgan_fp::BIGINT[] AS morgan_fp_ids, tox_fp::BIGINT[] AS tox_fp_ids
FROM exported_labels JOIN morgan_features USING (compound_id)
