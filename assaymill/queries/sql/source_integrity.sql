SELECT 'activity_no_compound' AS check_name, count(*) AS n_checked,
    count(*) FILTER (compound_id IS NULL) AS n_bad
FROM activities
UNION ALL
SELECT 'activity_unknown_assay', count(*),
    count(*) FILTER (assay_id NOT IN (SELECT assay_id FROM assays))
FROM activities
UNION ALL
SELECT 'activity_repeated', count(*), count(*) - (
    SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (activity_id, release_no) FROM activities)
)
FROM activities
UNION ALL
SELECT 'assay_no_target', count(*),
    count(*) FILTER (target_id IS NULL OR target_id NOT IN (SELECT target_id FROM targets))
FROM assays
UNION ALL
SELECT 'assay_unused', count(*),
    count(*) FILTER (assay_id NOT IN (SELECT assay_id FROM activities))
FROM assays
UNION ALL
SELECT 'target_unused', count(*), count(*) FILTER (
    target_id NOT IN (SELECT target_id FROM assays WHERE target_id IS NOT NULL)
)
FROM targets
