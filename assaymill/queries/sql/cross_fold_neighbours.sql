-- Uses: relatives, assign_folds
WITH placed AS (
    SELECT relatives.*, fold AS relative_fold
    FROM relatives JOIN assign_folds ON assign_folds.compound_id = relative_id
)
SELECT own.compound_id, fold, count(relative_id) AS n_neighbours,
    first(relative_id ORDER BY similarity DESC, relative_id) AS nearest_id,
    max(similarity) AS similarity
FROM assign_folds AS own
LEFT JOIN placed ON placed.compound_id = own.compound_id AND relative_fold != fold
WHERE fold IS NOT NULL
GROUP BY own.compound_id, fold
