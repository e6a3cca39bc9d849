-- Uses: process_assays
SELECT compound_id, target_id, count(*) AS n_assays,
    count(*) FILTER (label = 1) AS n_active,
    count(*) FILTER (label = -1) AS n_inactive,
    CASE WHEN n_active > n_inactive THEN 1 WHEN n_active < n_inactive THEN -1 END AS label,
    median(p_median) AS potency
FROM process_assays JOIN assays USING (assay_id)
WHERE target_id IS NOT NULL
GROUP BY compound_id, target_id
