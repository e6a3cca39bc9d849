SELECT screen_id, week_start, n_results, n_active, n_active / n_results AS hit_rate,
    if(abs(mean) <= 1e-9, 0, mean) AS mean_response
FROM (
    SELECT screen_id, date_trunc('week', tested_at)::DATE AS week_start,
        count(*) AS n_results,
        count(*) FILTER (translate(trim(outcome, ' '), 'ACEITV', 'aceitv') = 'active')
            AS n_active,
        avg(response) FILTER (isfinite(response)) AS mean
    FROM (SELECT DISTINCT ON (result_id) * FROM screen_results)
    WHERE tested_at IS NOT NULL
    GROUP BY ALL
)
