-- Uses: target_labels
SELECT compound_id, n_targets, n_hit,
    ranked[1].target_id AS best_target_id, ranked[1].potency AS best_potency,
    ranked[2].target_id AS next_target_id, ranked[2].potency AS next_potency
FROM (
    SELECT compound_id, count(*) AS n_targets, count(*) FILTER (label = 1) AS n_hit,
        list(
            {'target_id': target_id, 'potency': round(potency, 6)}
            ORDER BY round(potency, 6) DESC, target_id
        ) AS ranked
    FROM target_labels
    WHERE potency IS NOT NULL
    GROUP BY compound_id
)
WHERE n_targets >= 2
