-- Uses: process_assays
WITH places AS (
    SELECT assay_id, row_number() OVER (ORDER BY count(label) DESC, assay_id) AS place
    FROM process_assays
    GROUP BY assay_id
)
SELECT compound_id,
    max(label) FILTER (place = 1) AS label_1, max(label) FILTER (place = 2) AS label_2,
    max(label) FILTER (place = 3) AS label_3, max(label) FILTER (place = 4) AS label_4,
    max(label) FILTER (place = 5) AS label_5, max(label) FILTER (place = 6) AS label_6,
    max(label) FILTER (place = 7) AS label_7, max(label) FILTER (place = 8) AS label_8
FROM process_assays JOIN places USING (assay_id)
WHERE label IS NOT NULL AND place <= 8
GROUP BY compound_id
