-- Uses: standardise_measurements
WITH labelled AS (
    SELECT m.compound_id, m.assay_id, label, release_no,
        min(release_no) OVER (PARTITION BY m.compound_id, m.assay_id) AS first_release
    FROM standardise_measurements AS m JOIN activities USING (activity_id)
    WHERE m.compound_id IS NOT NULL AND label IS NOT NULL
)
SELECT compound_id, assay_id, first_release,
    if(first_release < 25, 'train', 'test') AS split, min(label) AS label,
    count(*) FILTER (first_release < 25) OVER (PARTITION BY assay_id) AS n_train
FROM labelled
WHERE release_no < 25 OR first_release >= 25
GROUP BY compound_id, assay_id, first_release
HAVING count(DISTINCT labelled.label) = 1
