-- Uses: descriptor_entries
WITH keys AS (
    SELECT feature, feature_key, count(*) AS support, count(DISTINCT amount) AS n_amounts,
        list((compound_id, amount) ORDER BY compound_id) AS postings
    FROM descriptor_entries
    GROUP BY ALL
),
judged AS (
    SELECT *, min(feature_key) OVER (PARTITION BY feature, postings) AS first_key,
        CASE
            WHEN support < 5 THEN 'rare'
            WHEN support = (SELECT count(DISTINCT compound_id) FROM plugin_descriptors)
                AND n_amounts = 1 THEN 'constant'
            WHEN first_key < feature_key THEN 'duplicate'
            ELSE 'kept'
        END AS verdict
    FROM keys
)
SELECT feature, feature_key, support, verdict,
    if(verdict = 'duplicate', first_key, NULL) AS same_as,
    if(
        verdict = 'kept',
        row_number() OVER (PARTITION BY feature, verdict ORDER BY feature_key) - 1,
        NULL
    ) AS idx
FROM judged
