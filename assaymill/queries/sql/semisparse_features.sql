-- Uses: semisparse_features_partial
SELECT compound_id, cats2d, shed, keyed_bits.pubchem, maccs_fp,
    coalesce(list_sort(bits), []) AS rdkit_fp, keyed_bits.n_labels
FROM semisparse_features_partial
JOIN keyed_bits USING (compound_id)
LEFT JOIN (
    SELECT compound_id,
        list(DISTINCT (('0x' || md5(path_code)[1:8])::BIGINT % 2048)::INT) AS bits
    FROM path_counts
    WHERE n_bonds BETWEEN 1 AND 7
    GROUP BY compound_id
) USING (compound_id)
