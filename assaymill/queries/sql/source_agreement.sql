-- Uses: target_labels, stream_screen_labels, dedupe_structures
WITH calls AS (
    SELECT dataset, kept_dataset, kept_id, target_id, bool_or(label = 1) AS active
    FROM (
        SELECT 'ChEMBL' AS dataset, compound_id, target_id, label FROM target_labels
        UNION ALL
        SELECT 'screen', 'SUB' || substance_id, target_id, label FROM stream_screen_labels
    )
    JOIN dedupe_structures USING (dataset, compound_id)
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT target_id,
    count(*) FILTER (s.active AND r.active) AS n_both_active,
    count(*) FILTER (NOT s.active AND NOT r.active) AS n_both_inactive,
    count(*) FILTER (s.active AND NOT r.active) AS n_screen_only_active,
    count(*) FILTER (NOT s.active AND r.active) AS n_screen_only_inactive,
    (n_both_active + n_both_inactive) / count(*) AS agreement
FROM calls AS s JOIN calls AS r USING (kept_dataset, kept_id, target_id)
WHERE s.dataset = 'screen' AND r.dataset = 'ChEMBL'
GROUP BY target_id
