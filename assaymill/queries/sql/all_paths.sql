-- Uses: graph_arcs
WITH RECURSIVE walks AS (
    SELECT dataset, compound_id, atom_no, [atom_no] AS visited,
        element AS there, element AS back
    FROM drawn_atoms
    WHERE element != 'H'
    UNION ALL
    SELECT dataset, compound_id, other, list_append(visited, other),
        there || '-=#:'[bond_order] || other_element,
        other_element || '-=#:'[bond_order] || back
    FROM walks JOIN graph_arcs USING (dataset, compound_id, atom_no)
    WHERE len(visited) <= 8 AND NOT list_contains(visited, other)
)
SELECT dataset, compound_id, least(there, back) AS path_code,
    (len(visited) - 1)::INT AS n_bonds, count(*) AS n_paths
FROM walks
WHERE visited[1] <= atom_no
GROUP BY ALL
