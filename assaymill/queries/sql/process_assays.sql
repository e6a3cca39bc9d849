-- Uses: standardise_measurements
SELECT compound_id, assay_id,
    if(count(DISTINCT label) = 1, min(label), NULL) AS label,
    count(DISTINCT label) = 2 AS conflict,
    count(*) AS n,
    median(potency) FILTER (relation IN ('=', '~')) AS p_median
FROM standardise_measurements
WHERE compound_id IS NOT NULL AND (label IS NOT NULL OR potency IS NOT NULL)
GROUP BY compound_id, assay_id
