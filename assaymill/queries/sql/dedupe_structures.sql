-- Uses: structures
SELECT dataset, compound_id,
    first(dataset) OVER in_order AS kept_dataset,
    first(compound_id) OVER in_order AS kept_id,
    count(*) OVER (PARTITION BY structure) AS n_same
FROM structures
WINDOW in_order AS (PARTITION BY structure ORDER BY dataset = 'screen', compound_id)
