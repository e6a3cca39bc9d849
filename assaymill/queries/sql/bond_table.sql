-- Uses: graph_arcs
-- Search outwards from one end of each bond, without using the bond, for its other end.
WITH RECURSIVE bonds AS (
    SELECT dataset, compound_id, atom_no AS atom_a, other AS atom_b, bond_order
    FROM graph_arcs
    WHERE dataset = 'ChEMBL' AND atom_no < other
),
reached (compound_id, atom_a, atom_b, atom_no, distance)
USING KEY (compound_id, atom_a, atom_b, atom_no) AS (
    SELECT compound_id, atom_a, atom_b, atom_a, 0 FROM bonds
    UNION ALL
    SELECT DISTINCT r.compound_id, r.atom_a, r.atom_b, arc.other, r.distance + 1
    FROM reached AS r
    JOIN graph_arcs AS arc USING (compound_id, atom_no)
    ANTI JOIN recurring.reached AS seen
        ON seen.compound_id = r.compound_id AND seen.atom_no = arc.other
        AND seen.atom_a = r.atom_a AND seen.atom_b = r.atom_b
    WHERE arc.dataset = 'ChEMBL' AND NOT (r.distance = 0 AND arc.other = r.atom_b)
)
SELECT compound_id, atom_a, atom_b, bond_order, distance + 1 AS ring_size
FROM bonds
LEFT JOIN (FROM reached WHERE atom_no = atom_b) USING (compound_id, atom_a, atom_b)
