-- Uses: path_counts
WITH spellings AS (
    SELECT compound_id, path_code, n_paths FROM path_counts
    UNION
    SELECT compound_id,
        array_to_string(list_reverse(regexp_extract_all(path_code, '[A-Za-z]+|.')), ''),
        n_paths
    FROM path_counts
)
SELECT compound_id, key_set, key_bit, count(*)::INT AS n_patterns
FROM spellings JOIN key_patterns USING (path_code)
WHERE n_paths >= min_count
GROUP BY ALL
