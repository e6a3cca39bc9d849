-- Uses: merged_labels
SELECT compound_id, assay_id, task_no, label
FROM merged_labels
JOIN (
    SELECT assay_id, row_number() OVER (ORDER BY assay_id) - 1 AS task_no
    FROM merged_labels
    GROUP BY assay_id
    HAVING count(*) FILTER (label = 1) >= 10 AND count(*) FILTER (label = -1) >= 10
) USING (assay_id)
