-- Uses: replicate_stats
SELECT activity_id, compound_id, assay_id, n, p_median,
    round(potency - p_median, 6) AS gap,
    abs(gap) > 2.5 AND floor(abs(gap) + 0.5) % 3 = 0 AS unit_slip
FROM standardise_measurements JOIN replicate_stats USING (compound_id, assay_id)
WHERE relation IN ('=', '~') AND n >= 3 AND abs(gap) >= 2
