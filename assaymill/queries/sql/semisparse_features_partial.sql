-- Uses: keyed_bits, atom_table, topological_distances
WITH typed AS (
    SELECT compound_id, atom_no, unnest(regexp_extract_all(atom_types, '.')) AS letter
    FROM atom_table
),
histograms AS (
    SELECT d.compound_id, histogram(10 * (list_position(
        string_split('AA AD AL AN AP DD DL DN DP LL LN LP NN NP PP', ' '),
        least(a.letter, b.letter) || greatest(a.letter, b.letter)
    ) - 1) + distance - 1) AS slots
    FROM topological_distances AS d
    JOIN typed AS a ON a.compound_id = d.compound_id AND a.atom_no = d.atom_a
    JOIN typed AS b ON b.compound_id = d.compound_id AND b.atom_no = d.atom_b
    GROUP BY ALL
),
counted AS (
    SELECT *, [coalesce(slots[slot::INT], 0)::INT FOR slot IN range(150)] AS cats2d
    FROM keyed_bits LEFT JOIN histograms USING (compound_id)
)
SELECT compound_id, cats2d,
    [
        coalesce(round(exp(-list_sum(
            [n / list_sum(ten) * ln(n / list_sum(ten)) FOR n IN list_filter(ten, lambda n: n > 0)]
        )), 6), 0)
        FOR ten IN [cats2d[k + 1:k + 10] FOR k IN range(0, 150, 10)]
    ] AS shed,
    pubchem, n_labels
FROM counted
