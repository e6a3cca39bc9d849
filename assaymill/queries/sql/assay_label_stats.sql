-- Uses: process_assays
SELECT assay_id, count(*) AS n_compounds,
    count(*) FILTER (label = 1) AS n_active,
    count(*) FILTER (label = -1) AS n_inactive,
    count(*) FILTER (conflict) AS n_conflict,
    count(*) FILTER (label IS NULL AND NOT conflict) AS n_undecided,
    n_active / nullif(n_active + n_inactive, 0) AS active_share
FROM process_assays
GROUP BY assay_id
