-- Uses: merge_assays
SELECT compound_id, coalesce(label_ids, []) AS label_ids,
    coalesce(label_values, []) AS label_values, coalesce(n_open, 0)::INT AS n_open
FROM sdf_to_compounds
LEFT JOIN merge_assays USING (compound_id)
LEFT JOIN (
    SELECT compound_id, count(*) AS n_open
    FROM process_assays
    WHERE label IS NULL
    GROUP BY compound_id
) USING (compound_id)
