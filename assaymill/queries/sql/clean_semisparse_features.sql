-- Uses: semisparse_features_partial
WITH vectors AS (
    SELECT compound_id, 'CATS2D_clean' AS feature, cats2d::DOUBLE[] AS slots
    FROM semisparse_features_partial
    UNION ALL
    SELECT compound_id, 'SHED_clean', shed FROM semisparse_features_partial
),
cells AS (
    SELECT compound_id, feature, generate_subscripts(slots, 1) AS slot,
        unnest(slots) AS amount
    FROM vectors
),
varied AS (
    SELECT feature, slot, list(amount ORDER BY compound_id) AS amounts
    FROM cells
    GROUP BY ALL
    HAVING count(*) FILTER (amount != 0) >= 5 AND min(amount) < max(amount)
),
kept AS (
    SELECT feature, min(slot) AS slot,
        row_number() OVER (PARTITION BY feature ORDER BY min(slot)) - 1 AS idx
    FROM varied
    GROUP BY feature, amounts
)
SELECT compound_id, feature,
    coalesce(list(idx ORDER BY idx) FILTER (idx >= 0 AND amount != 0), []) AS ids,
    coalesce(list(amount ORDER BY idx) FILTER (idx >= 0 AND amount != 0), []) AS amounts,
    count(idx) AS width
FROM cells LEFT JOIN kept USING (feature, slot)
GROUP BY ALL
