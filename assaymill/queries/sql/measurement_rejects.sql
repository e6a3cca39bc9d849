-- Uses: standardise_measurements
SELECT if(m.compound_id IS NULL, 'no_compound', problem) AS reason,
    coalesce(trim(standard_units, ' '), '') AS units,
    count(*) AS n_rows,
    count(DISTINCT m.assay_id) AS n_assays,
    min(activity_id) AS first_activity_id
FROM standardise_measurements AS m JOIN activities USING (activity_id)
WHERE m.compound_id IS NULL OR (label IS NULL AND potency IS NULL)
GROUP BY ALL
