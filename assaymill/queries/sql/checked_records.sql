-- Uses: record_properties
WITH tagged AS (
    SELECT dataset, record_id,
        nullif(trim(max(prop_value) FILTER (tag = 'compound_id'), ' '), '') AS compound_id,
        trim(max(prop_value) FILTER (tag = 'revision'), ' ') AS revision
    FROM record_properties
    GROUP BY ALL
),
counted AS (
    SELECT *,
        try_cast(regexp_extract(lines[4][1:3], '^ *([0-9]+) *$', 1) AS INT) AS n_atoms,
        try_cast(regexp_extract(lines[4][4:6], '^ *([0-9]+) *$', 1) AS INT) AS n_bonds
    FROM record_lines
),
cut AS (
    SELECT *,
        lines[5:4 + n_atoms] AS atom_lines,
        [
            [
                try_cast(regexp_extract(line[k:k + 2], '^ *([0-9]+) *$', 1) AS INT)
                FOR k IN [1, 4, 7]
            ]
            FOR line IN lines[5 + n_atoms:4 + n_atoms + n_bonds]
        ] AS bonds,
        lines[5 + n_atoms + n_bonds:] AS rest
    FROM counted
)
SELECT dataset, record_id, compound_id, n_atoms, n_bonds, atom_lines, bonds,
    if(regexp_full_match(revision, '[0-9]{1,9}'), try_cast(revision AS INT), 0) AS revision,
    array_to_string(lines[1:4 + n_atoms + n_bonds + list_position(rest, 'M  END')], E'\n')
        AS mol_block,
    CASE
        WHEN coalesce(trim(record_text, E' \t\r\n'), '') = '' THEN 'empty'
        WHEN list_contains(lines, '$$$$') THEN 'glued'
        WHEN n_atoms IS NULL OR n_bonds IS NULL OR lines[4] NOT LIKE '%V2000%' THEN 'header'
        WHEN n_atoms = 0 THEN 'no_atoms'
        WHEN n_atoms != len([
            line FOR line IN atom_lines
            IF regexp_full_match(trim(line[32:34], ' '), '[A-Z][a-z]{0,2}')
        ]) THEN 'atoms'
        WHEN n_bonds != list_unique([
            list_sort(b[1:2]) FOR b IN bonds
            IF b[1] BETWEEN 1 AND n_atoms AND b[2] BETWEEN 1 AND n_atoms
                AND b[1] != b[2] AND b[3] BETWEEN 1 AND 4
        ]) THEN 'bonds'
        WHEN NOT list_contains(rest, 'M  END') OR rest[1] NOT LIKE 'M  %' THEN 'no_end'
        WHEN compound_id IS NULL THEN 'no_id'
        ELSE 'ok'
    END AS status
FROM cut LEFT JOIN tagged USING (dataset, record_id)
