-- Uses: tox_features
WITH carriers AS (
    SELECT key_bit, count(*) AS n_compounds,
        sum(n_active)::BIGINT AS n_active, sum(n_inactive)::BIGINT AS n_inactive
    FROM (SELECT compound_id, unnest(tox_fp) AS key_bit FROM tox_features)
    JOIN merge_assays USING (compound_id)
    GROUP BY key_bit
),
others AS (
    SELECT *,
        (SELECT sum(n_active)::DOUBLE FROM merge_assays) - n_active AS a,
        (SELECT sum(n_inactive)::DOUBLE FROM merge_assays) - n_inactive AS i
    FROM carriers
)
SELECT key_bit, n_compounds, n_active, n_inactive,
    ((n_active + 0.5) * (i + 0.5)) / ((n_inactive + 0.5) * (a + 0.5)) AS odds_ratio
FROM others
