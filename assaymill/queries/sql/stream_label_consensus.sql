-- Uses: standardise_measurements
SELECT m.compound_id, m.assay_id,
    count(*) FILTER (label = 1) AS n_active,
    count(*) FILTER (label = -1) AS n_inactive,
    n_active > 0 AND n_inactive > 0 AS conflict,
    if(conflict, NULL, min(label)) AS label,
    max(measured_at) AS last_measured_at
FROM standardise_measurements AS m JOIN activities USING (activity_id)
WHERE m.compound_id IS NOT NULL AND label IS NOT NULL
GROUP BY m.compound_id, m.assay_id
