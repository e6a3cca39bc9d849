-- Uses: target_labels
WITH chances AS (
    SELECT compound_id, label,
        (count(*) FILTER (label = 1) OVER others + 1) / (count(*) OVER others + 2) AS p
    FROM target_labels
    WHERE label IS NOT NULL
    WINDOW others AS (
        PARTITION BY target_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
),
counted AS (
    SELECT compound_id, count(*) AS n, count(*) FILTER (label = 1) AS k, sum(p) AS mean
    FROM chances
    GROUP BY compound_id
    HAVING n >= 10
),
tested AS (
    SELECT compound_id, n AS n_targets, k AS n_active, mean AS n_expected,
        round(CASE
            WHEN k <= mean THEN 0
            ELSE k * ln(k / mean) + (n - k) * ln(greatest(n - k, 1) / (n - mean))
        END, 6) AS surprise
    FROM counted
)
SELECT * FROM tested
WHERE surprise >= (
    SELECT min(surprise) FROM (
        SELECT surprise FROM tested
        QUALIFY exp(-surprise) <= 0.05 * cume_dist() OVER (ORDER BY surprise DESC)
    )
)
