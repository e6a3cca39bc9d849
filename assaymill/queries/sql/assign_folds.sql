-- Uses: sdf_to_compounds
SELECT compound_id, count(DISTINCT cluster_id)::INT AS n_clusters,
    min(cluster_id) AS cluster_id, ((min(cluster_id) % 3 + 3) % 3)::INT AS fold
FROM sdf_to_compounds LEFT JOIN cluster_mapping USING (compound_id)
GROUP BY compound_id
