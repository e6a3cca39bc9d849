-- Uses: checked_records
SELECT dataset, compound_id, record_id, revision, mol_block, n_atoms, n_bonds, atom_lines,
    bonds, count(*) OVER (PARTITION BY compound_id) AS n_records
FROM checked_records
WHERE dataset = 'ChEMBL' AND status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY compound_id ORDER BY revision DESC, mol_block DESC
) = 1
UNION ALL
SELECT dataset, 'SUB' || record_id, record_id, NULL, mol_block, n_atoms, n_bonds,
    atom_lines, bonds, 1
FROM checked_records
WHERE dataset = 'screen' AND status IN ('ok', 'no_id')
