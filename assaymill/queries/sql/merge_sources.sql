-- Uses: process_assays, stream_screen_labels, dedupe_structures
SELECT kept_dataset, kept_id, assay_id,
    if(count(DISTINCT label) = 1, min(label), NULL) AS label,
    count(DISTINCT label) = 2 AS conflict,
    count(*) AS n
FROM (
    SELECT 'ChEMBL' AS dataset, compound_id, assay_id, label FROM process_assays
    UNION ALL
    SELECT 'screen', 'SUB' || substance_id, 'SCR' || screen_id, label
    FROM stream_screen_labels
)
JOIN dedupe_structures USING (dataset, compound_id)
WHERE label IS NOT NULL
GROUP BY kept_dataset, kept_id, assay_id
