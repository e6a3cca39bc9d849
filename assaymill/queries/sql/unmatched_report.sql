-- Uses: process_assays, sdf_to_compounds, sdf_record_status
WITH labelled AS (
    SELECT compound_id, count(*) AS n_labels
    FROM process_assays
    WHERE label IS NOT NULL
    GROUP BY compound_id
)
SELECT compound_id, 'no_label' AS reason, 0::BIGINT AS n_labels
FROM sdf_to_compounds ANTI JOIN labelled USING (compound_id)
UNION ALL
SELECT compound_id,
    CASE WHEN compound_id IN (SELECT compound_id FROM sdf_record_status)
        THEN 'rejected_structure' ELSE 'no_structure' END,
    n_labels
FROM labelled ANTI JOIN sdf_to_compounds USING (compound_id)
