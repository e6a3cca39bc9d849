-- Uses: graph_arcs
WITH bonded AS (
    SELECT compound_id, atom_no, element, charge, count(other)::INT AS degree,
        coalesce(sum(if(bond_order = 4, 1.5, bond_order)), 0)::DOUBLE AS bond_sum,
        count(*) FILTER (other_element != 'C') AS n_not_carbon
    FROM drawn_atoms LEFT JOIN graph_arcs USING (dataset, compound_id, atom_no)
    WHERE dataset = 'ChEMBL' AND element != 'H'
    GROUP BY ALL
),
donors AS (
    SELECT *,
        charge = 0 AND (element = 'O' AND bond_sum < 2 OR element = 'N' AND bond_sum < 3)
            AS is_donor
    FROM bonded
)
SELECT compound_id, atom_no, element, charge, degree, bond_sum,
    concat(
        if(element = 'O' OR element = 'N' AND NOT is_donor AND charge <= 0, 'A', ''),
        if(is_donor, 'D', ''),
        if(element IN ('Cl', 'Br', 'I') OR element = 'C' AND n_not_carbon = 0, 'L', ''),
        if(charge < 0, 'N', ''),
        if(charge > 0, 'P', '')
    ) AS atom_types
FROM donors
