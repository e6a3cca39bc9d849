-- Uses: tox_features, atom_environments
SELECT compound_id, tox_fp, coalesce(list_sort(bits), []) AS morgan_fp, n_labels
FROM tox_features
LEFT JOIN (
    SELECT compound_id, list(DISTINCT (('0x' || code[1:8])::BIGINT % 2048)::INT) AS bits
    FROM atom_environments
    WHERE radius <= 2
    GROUP BY compound_id
) USING (compound_id)
