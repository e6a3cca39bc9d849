-- Uses: exported_labels, bond_table, atom_table, plugin_features
WITH rings AS (
    SELECT compound_id, list_sort(list(DISTINCT ring_size::BIGINT)) AS sizes
    FROM bond_table
    WHERE ring_size IS NOT NULL
    GROUP BY compound_id
),
entries AS (
    SELECT compound_id, element, count(*) AS n
    FROM atom_table SEMI JOIN merge_assays USING (compound_id)
    GROUP BY ALL
),
common AS (
    SELECT element, list((compound_id, n) ORDER BY compound_id) AS postings
    FROM entries
    GROUP BY element
    HAVING count(*) >= 5
        AND (count(*) < (SELECT count(*) FROM merge_assays) OR min(n) < max(n))
),
numbered AS (
    SELECT element, row_number() OVER (ORDER BY element) - 1 AS idx
    FROM (SELECT min(element) AS element FROM common GROUP BY postings)
),
cleaned AS (
    SELECT compound_id, list(idx ORDER BY idx) AS ids, list(n::FLOAT ORDER BY idx) AS counts
    FROM entries JOIN numbered USING (element)
    GROUP BY compound_id
),
sums AS (
    SELECT compound_id, [0::BIGINT] AS slot, [feature_value::FLOAT] AS total
    FROM plugin_features
    WHERE feature = 'path_sum' AND NOT failed
)
SELECT exported_labels.*,
    coalesce(sizes, []) AS rings_ids, [1::FLOAT FOR x IN coalesce(sizes, [])] AS rings_values,
    coalesce(ids, []) AS elements_ids, coalesce(counts, []) AS elements_values,
    coalesce(slot, []) AS path_sum_ids, coalesce(total, []) AS path_sum_values
FROM exported_labels
LEFT JOIN rings USING (compound_id)
LEFT JOIN cleaned USING (compound_id)
LEFT JOIN sums USING (compound_id)
