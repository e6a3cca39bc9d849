-- Uses: standardise_measurements
SELECT compound_id, assay_id, count(*) AS n,
    min(potency) AS p_min, median(potency) AS p_median, max(potency) AS p_max,
    if(stddev_samp(potency) < 1e-9, 0, stddev_samp(potency)) AS p_stddev
FROM standardise_measurements
WHERE compound_id IS NOT NULL AND relation IN ('=', '~')
GROUP BY compound_id, assay_id
HAVING count(*) >= 2
