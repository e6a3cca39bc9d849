WITH converted AS (
    SELECT activities.*, trim(standard_relation, ' ') AS given, standard_value * to_nm AS nm,
        CASE
            WHEN standard_value IS NULL THEN 'no_value'
            WHEN to_nm IS NULL THEN 'unit'
            WHEN NOT isfinite(nm) OR nm <= 0 THEN 'bad_value'
            WHEN coalesce(given, '') NOT IN ('=', '~', '<', '<=', '>', '>=') THEN 'relation'
        END AS problem
    FROM activities LEFT JOIN unit_factors ON unit = trim(standard_units, ' ')
)
SELECT activity_id, compound_id, assay_id, problem,
    if(problem IS NULL, given, NULL) AS relation,
    if(problem IS NULL, nm, NULL) AS value_nm,
    9 - log10(value_nm) AS potency,
    CASE
        WHEN value_nm <= 1000 AND relation IN ('=', '~', '<', '<=') THEN 1
        WHEN value_nm >= 10000 AND relation IN ('=', '~', '>', '>=') THEN -1
        ELSE CASE translate(trim(activity_comment, ' '), 'ACEINOTV', 'aceinotv')
            WHEN 'active' THEN 1 WHEN 'inactive' THEN -1 WHEN 'not active' THEN -1
        END
    END AS label
FROM converted
