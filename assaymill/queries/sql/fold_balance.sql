-- Uses: merged_labels, assign_folds
WITH placed AS (
    SELECT merged_labels.*, cluster_id, coalesce(fold, -1) AS fold,
        count(DISTINCT compound_id) OVER (PARTITION BY cluster_id) AS cluster_size,
        count(DISTINCT label) OVER (PARTITION BY assay_id, assign_folds.fold) AS n_kinds
    FROM merged_labels JOIN assign_folds USING (compound_id)
)
SELECT fold,
    count(DISTINCT compound_id) AS n_compounds,
    count(DISTINCT cluster_id) AS n_clusters,
    if(fold = -1, 0, max(cluster_size)) AS largest_cluster,
    count(*) FILTER (label = 1) AS n_active,
    count(*) FILTER (label = -1) AS n_inactive,
    count(DISTINCT assay_id) AS n_assays,
    count(DISTINCT assay_id) FILTER (n_kinds = 2) AS n_testable
FROM placed
GROUP BY fold
