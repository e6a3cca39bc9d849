SELECT substance_id, screen_id,
    count(*) OVER (PARTITION BY substance_id, screen_id) AS n_results,
    result_id, target_id,
    CASE translate(trim(outcome, ' '), 'ACEINTV', 'aceintv')
        WHEN 'active' THEN 1 WHEN 'inactive' THEN -1
    END AS label
FROM (SELECT DISTINCT ON (result_id) * FROM screen_results)
QUALIFY row_number() OVER (
    PARTITION BY substance_id, screen_id ORDER BY tested_at DESC NULLS LAST, result_id DESC
) = 1
