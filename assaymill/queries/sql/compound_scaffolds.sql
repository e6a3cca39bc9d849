-- Uses: molecules
-- An atom that is removed stays in the list, without arcs.
WITH RECURSIVE peeled AS (
    SELECT compound_id, atoms FROM molecules WHERE dataset = 'ChEMBL'
    UNION
    SELECT compound_id, [
        {
            'element': a.element,
            'charge': a.charge,
            'arcs': [
                arc FOR arc IN a.arcs IF len(a.arcs) > 1 AND len(atoms[arc.other].arcs) > 1
            ]
        }
        FOR a IN atoms
    ]
    FROM peeled
),
scaffolds AS (
    SELECT compound_id, atoms, len([a FOR a IN atoms IF a.arcs != []])::INT AS n_atoms,
        (list_sum([len(a.arcs) FOR a IN atoms]) // 2)::INT AS n_bonds
    FROM peeled
    QUALIFY row_number() OVER (PARTITION BY compound_id ORDER BY n_bonds) = 1
),
levels AS (
    SELECT *, 0 AS radius,
        [md5(concat_ws(',', a.element, a.charge, len(a.arcs)))[1:16] FOR a IN atoms] AS codes
    FROM scaffolds
    UNION ALL
    SELECT compound_id, atoms, n_atoms, n_bonds, radius + 1,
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
SELECT compound_id, n_atoms, n_bonds,
    if(n_atoms > 0, min(compound_id) OVER same, NULL) AS scaffold_key,
    if(n_atoms > 0, count(*) OVER same, NULL) AS n_members
FROM (
    SELECT *, list_sort([code FOR code, k IN codes IF atoms[k].arcs != []]) AS structure
    FROM levels
    WHERE radius = 3
)
WINDOW same AS (PARTITION BY structure)
