-- Uses: process_assays
WITH earlier AS (
    SELECT m.compound_id, m.assay_id, count(*) AS old_n,
        if(count(DISTINCT label) = 1, min(label), NULL) AS old_label
    FROM standardise_measurements AS m JOIN activities USING (activity_id)
    WHERE release_no < 25 AND (label IS NOT NULL OR potency IS NOT NULL)
    GROUP BY ALL
)
SELECT process_assays.*, old_label,
    CASE
        WHEN old_n IS NULL THEN 'new'
        WHEN label IS DISTINCT FROM old_label THEN 'relabelled'
        WHEN n > old_n THEN 'remeasured'
        ELSE 'same'
    END AS change
FROM process_assays LEFT JOIN earlier USING (compound_id, assay_id)
