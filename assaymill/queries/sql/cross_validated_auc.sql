-- Uses: supported_labels, assign_folds, fingerprints
WITH examples AS (
    SELECT 'ChEMBL' AS dataset, compound_id, assay_id, label, fold
    FROM supported_labels JOIN assign_folds USING (compound_id)
    WHERE fold IS NOT NULL
),
training AS (
    SELECT * REPLACE (unnest([(fold + 1) % 3, (fold + 2) % 3]) AS fold) FROM examples
),
models AS (
    SELECT assay_id, fold, count(*) AS n_train, avg((label = 1)::INT) AS p
    FROM training
    GROUP BY ALL
    HAVING count(DISTINCT label) = 2
),
weights AS (
    SELECT assay_id, fold, code,
        ln((count(*) FILTER (label = 1) + 1) / (count(*) * p + 1))::DECIMAL(18, 6) AS weight
    FROM training
    JOIN models USING (assay_id, fold)
    JOIN fingerprints USING (dataset, compound_id)
    GROUP BY assay_id, fold, code, p
),
scores AS (
    SELECT assay_id, fold, compound_id, label, coalesce(sum(weight), 0) AS score
    FROM examples
    LEFT JOIN fingerprints USING (dataset, compound_id)
    LEFT JOIN weights USING (assay_id, fold, code)
    GROUP BY ALL
)
SELECT assay_id, fold, n_train,
    count(DISTINCT a.compound_id) AS n_active, count(DISTINCT i.compound_id) AS n_inactive,
    avg((sign(a.score - i.score) + 1) / 2) AS auc
FROM models JOIN scores AS a USING (assay_id, fold) JOIN scores AS i USING (assay_id, fold)
WHERE a.label = 1 AND i.label = -1
GROUP BY ALL
