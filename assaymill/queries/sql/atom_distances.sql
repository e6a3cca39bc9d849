-- Uses: atom_table
-- The distance from every atom to every atom of its piece, itself included.
WITH RECURSIVE reached (compound_id, source, atom_no, distance)
USING KEY (compound_id, source, atom_no) AS (
    SELECT compound_id, atom_no, atom_no, 0 FROM atom_table
    UNION ALL
    SELECT DISTINCT r.compound_id, r.source, arc.other, r.distance + 1
    FROM reached AS r
    JOIN graph_arcs AS arc USING (compound_id, atom_no)
    ANTI JOIN recurring.reached AS seen
        ON seen.compound_id = r.compound_id AND seen.source = r.source
        AND seen.atom_no = arc.other
    WHERE arc.dataset = 'ChEMBL'
)
FROM reached
