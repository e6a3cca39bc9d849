-- Uses: all_paths
SELECT compound_id, path_code, n_bonds, n_paths FROM all_paths WHERE dataset = 'ChEMBL'
