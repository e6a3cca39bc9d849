-- Uses: atom_distances
WITH members AS (
    SELECT compound_id, atom_no, min(source) AS piece FROM atom_distances GROUP BY ALL
),
pieces AS (
    SELECT compound_id, piece, list(atom_no ORDER BY atom_no) AS atom_nos,
        sum(charge)::INT AS net_charge, (sum(degree) // 2 - count(*) + 1)::INT AS n_rings,
        list_sort(map_entries(histogram(element))) AS elements
    FROM members JOIN atom_table USING (compound_id, atom_no)
    GROUP BY ALL
)
SELECT compound_id, (count(*) OVER (PARTITION BY compound_id))::INT AS n_pieces,
    atom_nos, net_charge, n_rings,
    array_to_string([e.key || e.value FOR e IN elements], '') AS formula
FROM pieces
QUALIFY row_number() OVER (PARTITION BY compound_id ORDER BY len(atom_nos) DESC, piece) = 1
