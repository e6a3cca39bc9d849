-- Uses: graph_arcs
-- One row per compound; its list of atoms is indexed by atom_no and includes hydrogens.
WITH around AS (
    SELECT dataset, compound_id, atom_no,
        list({'other': other, 'bond_order': bond_order}) AS arcs
    FROM graph_arcs
    GROUP BY ALL
)
SELECT dataset, compound_id,
    list(
        {'element': element, 'charge': charge, 'arcs': coalesce(arcs, [])} ORDER BY atom_no
    ) AS atoms
FROM drawn_atoms LEFT JOIN around USING (dataset, compound_id, atom_no)
GROUP BY ALL
