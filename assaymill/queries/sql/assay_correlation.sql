-- Uses: process_assays
SELECT a.assay_id AS assay_a, b.assay_id AS assay_b, count(*) AS n_common,
    count(*) FILTER (a.label = b.label) AS n_agree,
    count(*) FILTER (a.label = 1 AND b.label = 1) AS n_both_active,
    CASE
        WHEN min(a.label) = max(a.label) OR min(b.label) = max(b.label) THEN NULL
        WHEN abs(corr(a.label, b.label)) <= 1e-12 THEN 0
        ELSE corr(a.label, b.label)
    END AS phi
FROM process_assays AS a JOIN process_assays AS b USING (compound_id)
WHERE a.assay_id < b.assay_id AND a.label IS NOT NULL AND b.label IS NOT NULL
GROUP BY assay_a, assay_b
HAVING count(*) >= 10
