-- Uses: sparse_entries, assign_folds
WITH grid AS (
    SELECT fold, unnest([1, 5, 25]) AS min_support FROM (SELECT unnest([0, 1, 2]) AS fold)
),
support AS (
    SELECT held_out AS fold, code,
        count(*) FILTER (own = held_out) AS inside,
        count(*) FILTER (own != held_out) AS outside
    FROM (
        SELECT code, fold AS own, unnest([0, 1, 2]) AS held_out
        FROM sparse_entries JOIN assign_folds USING (compound_id)
        WHERE feature = 'ECFC6'
    )
    GROUP BY ALL
)
SELECT fold, min_support,
    count(*) FILTER (outside >= min_support) AS width,
    coalesce(sum(inside), 0)::BIGINT AS n_entries,
    coalesce(sum(inside) FILTER (outside >= min_support), 0)::BIGINT AS n_covered,
    n_covered / nullif(n_entries, 0) AS coverage
FROM grid LEFT JOIN support USING (fold)
GROUP BY fold, min_support
