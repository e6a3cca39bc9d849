-- Uses: sparse_entries
WITH codes AS (
    SELECT feature, code, count(*) AS support, sum(n)::BIGINT AS total,
        count(DISTINCT n) AS n_amounts,
        list((compound_id, n) ORDER BY compound_id) AS postings
    FROM sparse_entries
    GROUP BY ALL
),
judged AS (
    SELECT *, min(code) OVER (PARTITION BY feature, postings) AS first_code,
        CASE
            WHEN support < 5 THEN 'rare'
            WHEN support = (SELECT count(*) FROM merge_assays) AND n_amounts = 1
                THEN 'constant'
            WHEN first_code < code THEN 'duplicate'
            ELSE 'kept'
        END AS verdict
    FROM codes
)
SELECT feature, code, support, total, verdict,
    if(verdict = 'duplicate', first_code, NULL) AS same_as,
    if(
        verdict = 'kept',
        row_number() OVER (PARTITION BY feature, verdict ORDER BY code) - 1,
        NULL
    ) AS idx
FROM judged
