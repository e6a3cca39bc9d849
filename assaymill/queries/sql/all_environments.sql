-- Uses: molecules
WITH RECURSIVE levels AS (
    SELECT dataset, compound_id, atoms, 0 AS radius,
        [md5(concat_ws(',', a.element, a.charge, len(a.arcs)))[1:16] FOR a IN atoms] AS codes
    FROM molecules
    UNION ALL
    SELECT dataset, compound_id, atoms, radius + 1,
        [
            md5(array_to_string(
                [codes[k]] || list_sort([arc.bond_order || codes[arc.other] FOR arc IN a.arcs]),
                '|'
            ))[1:16]
            FOR a, k IN atoms
        ]
    FROM levels
    WHERE radius < 3
)
SELECT dataset, compound_id, atom_no::INT AS atom_no, radius, code
FROM (
    SELECT dataset, compound_id, radius, unnest(atoms) AS atom, unnest(codes) AS code,
        generate_subscripts(codes, 1) AS atom_no
    FROM levels
)
WHERE atom.element != 'H'
