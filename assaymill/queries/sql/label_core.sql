-- Uses: merged_labels
-- A pass marks its weak labels. The next one has the others, unless none was weak.
WITH RECURSIVE passes AS (
    SELECT *, false AS weak, false AS settled FROM merged_labels
    UNION ALL
    SELECT *, NOT bool_or(weak) OVER ()
    FROM (
        SELECT compound_id, assay_id, label,
            sum((label = 1)::INT) OVER (PARTITION BY assay_id) < 5
                OR sum((label = -1)::INT) OVER (PARTITION BY assay_id) < 5
                OR count(*) OVER (PARTITION BY compound_id) < 5 AS weak
        FROM passes
        WHERE NOT passes.weak AND NOT settled
    )
)
SELECT compound_id, assay_id, label FROM passes WHERE settled
