WITH latest AS (
    FROM plugin_descriptors
    QUALIFY row_number() OVER (
        PARTITION BY compound_id ORDER BY computed_at DESC, descriptor_id DESC
    ) = 1
),
members AS (
    SELECT compound_id, 'dense' AS feature,
        printf('%04d', generate_subscripts(dense, 1) - 1) AS feature_key,
        unnest(dense) AS amount
    FROM latest
    UNION ALL
    SELECT compound_id, 'sparse', member.term, member.amount
    FROM (SELECT compound_id, unnest(sparse) AS member FROM latest)
)
SELECT compound_id, feature, feature_key, max(amount) AS amount
FROM members
WHERE feature_key IS NOT NULL AND isfinite(amount) AND amount != 0
GROUP BY ALL
