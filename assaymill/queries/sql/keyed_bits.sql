-- Uses: merge_assays, pattern_matches
SELECT compound_id,
    coalesce(list(key_bit ORDER BY key_bit) FILTER (key_set = 'PubChem'), []) AS pubchem,
    coalesce(list(key_bit ORDER BY key_bit) FILTER (key_set = 'maccs_fp'), []) AS maccs_fp,
    coalesce(list(key_bit ORDER BY key_bit) FILTER (key_set = 'tox_fp'), []) AS tox_fp,
    n_active + n_inactive AS n_labels
FROM merge_assays LEFT JOIN pattern_matches USING (compound_id)
GROUP BY ALL
