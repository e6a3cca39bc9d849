-- Uses: merged_labels
SELECT depth,
    if(depth >= 1, coalesce(organism, ''), '*') AS organism,
    if(depth = 2, coalesce(target_family, ''), '*') AS target_family,
    count(*) AS n_labels,
    count(*) FILTER (label = 1) AS n_active,
    count(DISTINCT compound_id) AS n_compounds,
    count(DISTINCT assay_id) AS n_assays,
    count(DISTINCT target_id) AS n_targets
FROM (SELECT *, unnest([0, 1, 2]) AS depth FROM merged_labels)
LEFT JOIN assays USING (assay_id)
LEFT JOIN targets USING (target_id)
GROUP BY 1, 2, 3
