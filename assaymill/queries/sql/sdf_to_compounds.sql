-- Uses: drawn_atoms
SELECT compound_id, dataset, revision, mol_block, n_atoms, n_bonds, net_charge, n_records
FROM all_compounds
JOIN (
    SELECT dataset, compound_id, sum(charge)::INT AS net_charge FROM drawn_atoms GROUP BY ALL
) USING (dataset, compound_id)
WHERE dataset = 'ChEMBL'
