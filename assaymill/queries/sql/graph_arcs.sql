-- Uses: drawn_atoms
-- Every bond between two heavy atoms, once in each direction.
WITH bonds AS (SELECT dataset, compound_id, unnest(bonds) AS bond FROM all_compounds),
arcs AS (
    SELECT dataset, compound_id, bond[1] AS atom_no, bond[2] AS other, bond[3] AS bond_order
    FROM bonds
    UNION ALL
    SELECT dataset, compound_id, bond[2], bond[1], bond[3] FROM bonds
)
SELECT arcs.*, head.element AS other_element
FROM arcs
JOIN drawn_atoms AS tail USING (dataset, compound_id, atom_no)
JOIN drawn_atoms AS head
    ON head.dataset = arcs.dataset AND head.compound_id = arcs.compound_id
    AND head.atom_no = arcs.other
WHERE tail.element != 'H' AND head.element != 'H'
