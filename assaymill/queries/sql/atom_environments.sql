-- Uses: all_environments
SELECT compound_id, atom_no, radius, code FROM all_environments WHERE dataset = 'ChEMBL'
