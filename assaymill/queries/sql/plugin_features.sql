-- Uses: atom_distances, sdf_to_compounds
WITH sums AS (
    SELECT compound_id, sum(distance) / 2 AS feature_value
    FROM atom_distances
    GROUP BY compound_id
    HAVING count(*) = count(DISTINCT source) ** 2
),
branching AS (
    SELECT arc.compound_id, sum(1 / sqrt(a.degree * b.degree)) AS feature_value
    FROM graph_arcs AS arc
    JOIN atom_table AS a USING (compound_id, atom_no)
    JOIN atom_table AS b ON b.compound_id = arc.compound_id AND b.atom_no = arc.other
    WHERE dataset = 'ChEMBL' AND arc.atom_no < arc.other
    GROUP BY ALL
)
SELECT compound_id, 'path_sum' AS feature, feature_value, feature_value IS NULL AS failed
FROM sdf_to_compounds LEFT JOIN sums USING (compound_id)
UNION ALL
SELECT compound_id, 'branching', coalesce(feature_value, 0), false
FROM sdf_to_compounds LEFT JOIN branching USING (compound_id)
