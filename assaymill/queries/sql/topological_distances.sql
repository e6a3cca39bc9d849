-- Uses: graph_arcs
WITH RECURSIVE walks AS (
    SELECT dataset, compound_id, atom_no AS atom_a, other AS atom_no, 1 AS n_bonds
    FROM graph_arcs
    WHERE dataset = 'ChEMBL'
    UNION
    SELECT dataset, compound_id, atom_a, other, n_bonds + 1
    FROM walks JOIN graph_arcs USING (dataset, compound_id, atom_no)
    WHERE n_bonds < 10
)
SELECT compound_id, atom_a, atom_no AS atom_b, min(n_bonds) AS distance
FROM walks
WHERE atom_a < atom_no
GROUP BY ALL
