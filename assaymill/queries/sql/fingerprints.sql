-- Uses: all_environments
SELECT dataset, compound_id, code, count(*) AS n,
    count(*) OVER (PARTITION BY dataset, compound_id) AS n_codes
FROM all_environments
WHERE radius <= 2
GROUP BY dataset, compound_id, code
