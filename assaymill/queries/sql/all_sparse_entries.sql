-- Uses: fingerprints, all_paths
SELECT dataset, compound_id, 'ECFC4' AS feature, code, n::INT AS n FROM fingerprints
UNION ALL
SELECT dataset, compound_id, 'ECFC6', code, count(*)::INT FROM all_environments GROUP BY ALL
UNION ALL
SELECT dataset, compound_id, 'DFS8', path_code, n_paths::INT FROM all_paths
