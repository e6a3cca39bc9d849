-- Uses: all_compounds
SELECT dataset, compound_id, atom_no::INT AS atom_no, trim(line[32:34], ' ') AS element,
    CASE try_cast(regexp_extract(line[37:39], '^ *([0-9]+) *$', 1) AS INT)
        WHEN 1 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1
        WHEN 5 THEN -1 WHEN 6 THEN -2 WHEN 7 THEN -3
        ELSE 0
    END AS charge
FROM (
    SELECT dataset, compound_id, unnest(atom_lines) AS line,
        generate_subscripts(atom_lines, 1) AS atom_no
    FROM all_compounds
)
