-- Uses: sdf_to_compounds, bond_table, largest_fragment
WITH atomic_weights (element, mass) AS (
    VALUES
        ('H', 1.008), ('He', 4.0026), ('Li', 6.94), ('Be', 9.0122), ('B', 10.81),
        ('C', 12.011), ('N', 14.007), ('O', 15.999), ('F', 18.998), ('Ne', 20.180),
        ('Na', 22.990), ('Mg', 24.305), ('Al', 26.982), ('Si', 28.085), ('P', 30.974),
        ('S', 32.06), ('Cl', 35.45), ('Ar', 39.95), ('K', 39.098), ('Ca', 40.078),
        ('Sc', 44.956), ('Ti', 47.867), ('V', 50.942), ('Cr', 51.996), ('Mn', 54.938),
        ('Fe', 55.845), ('Co', 58.933), ('Ni', 58.693), ('Cu', 63.546), ('Zn', 65.38),
        ('Ga', 69.723), ('Ge', 72.630), ('As', 74.922), ('Se', 78.971), ('Br', 79.904),
        ('Kr', 83.798), ('Rb', 85.468), ('Sr', 87.62), ('Y', 88.906), ('Zr', 91.224),
        ('Nb', 92.906), ('Mo', 95.95), ('Tc', 97), ('Ru', 101.07), ('Rh', 102.91),
        ('Pd', 106.42), ('Ag', 107.87), ('Cd', 112.41), ('In', 114.82), ('Sn', 118.71),
        ('Sb', 121.76), ('Te', 127.60), ('I', 126.90), ('Xe', 131.29), ('Cs', 132.91),
        ('Ba', 137.33), ('La', 138.91), ('Ce', 140.12), ('Pr', 140.91), ('Nd', 144.24),
        ('Pm', 145), ('Sm', 150.36), ('Eu', 151.96), ('Gd', 157.25), ('Tb', 158.93),
        ('Dy', 162.50), ('Ho', 164.93), ('Er', 167.26), ('Tm', 168.93), ('Yb', 173.05),
        ('Lu', 174.97), ('Hf', 178.49), ('Ta', 180.95), ('W', 183.84), ('Re', 186.21),
        ('Os', 190.23), ('Ir', 192.22), ('Pt', 195.08), ('Au', 196.97), ('Hg', 200.59),
        ('Tl', 204.38), ('Pb', 207.2), ('Bi', 208.98), ('Po', 209), ('At', 210),
        ('Rn', 222), ('Fr', 223), ('Ra', 226), ('Ac', 227), ('Th', 232.04),
        ('Pa', 231.04), ('U', 238.03), ('Np', 237), ('Pu', 244), ('Am', 243),
        ('Cm', 247), ('Bk', 247), ('Cf', 251), ('Es', 252), ('Fm', 257),
        ('Md', 258), ('No', 259), ('Lr', 262), ('Rf', 267), ('Db', 268),
        ('Sg', 269), ('Bh', 270), ('Hs', 269), ('Mt', 277), ('Ds', 281),
        ('Rg', 282), ('Cn', 285), ('Nh', 286), ('Fl', 290), ('Mc', 290),
        ('Lv', 293), ('Ts', 294), ('Og', 294)
),
of_atoms AS (
    SELECT compound_id, count(atom_no)::INT AS n_heavy_atoms,
        (count(*) FILTER (element != 'C'))::INT AS n_heteroatoms,
        if(count(mass) = count(atom_no), coalesce(sum(mass), 0), NULL)::DOUBLE
            AS heavy_atom_mass,
        (count(*) FILTER (atom_types LIKE '%D%'))::INT AS n_donors,
        (count(*) FILTER (atom_types LIKE '%A%'))::INT AS n_acceptors,
        coalesce(sum(degree * degree), 0)::BIGINT AS zagreb_1
    FROM sdf_to_compounds
    LEFT JOIN atom_table USING (compound_id)
    LEFT JOIN atomic_weights USING (element)
    GROUP BY compound_id
),
bonds AS (
    SELECT bond.*, a.degree AS degree_a, b.degree AS degree_b
    FROM bond_table AS bond
    JOIN atom_table AS a ON a.compound_id = bond.compound_id AND a.atom_no = atom_a
    JOIN atom_table AS b ON b.compound_id = bond.compound_id AND b.atom_no = atom_b
),
of_bonds AS (
    SELECT compound_id, count(bond_order) AS n_edges, max(ring_size) AS largest_ring,
        (count(*) FILTER (bond_order = 4))::INT AS n_aromatic_bonds,
        (count(*) FILTER (
            bond_order = 1 AND ring_size IS NULL AND least(degree_a, degree_b) > 1
        ))::INT AS n_rotatable_bonds,
        coalesce(sum(degree_a * degree_b), 0)::BIGINT AS zagreb_2,
        coalesce(sum(1 / sqrt(degree_a * degree_b)), 0) AS randic
    FROM sdf_to_compounds LEFT JOIN bonds USING (compound_id)
    GROUP BY compound_id
)
SELECT compound_id, n_heavy_atoms, n_heteroatoms, heavy_atom_mass, n_donors,
    n_acceptors, coalesce(n_pieces, 0) AS n_pieces,
    (n_edges - n_heavy_atoms + coalesce(n_pieces, 0))::INT AS n_rings,
    largest_ring, n_aromatic_bonds, n_rotatable_bonds, zagreb_1, zagreb_2, randic
FROM of_atoms
JOIN of_bonds USING (compound_id)
LEFT JOIN largest_fragment USING (compound_id)
