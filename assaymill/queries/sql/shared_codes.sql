-- Uses: fingerprints
-- Every compound of either source with every compound of the release that shares a code.
SELECT a.dataset, a.compound_id AS compound_a, b.compound_id AS compound_b,
    count(*)::INT AS n_shared, (a.n_codes + b.n_codes - count(*))::INT AS n_union,
    n_shared / n_union AS similarity
FROM fingerprints AS a JOIN fingerprints AS b USING (code)
WHERE b.dataset = 'ChEMBL'
GROUP BY a.dataset, compound_a, compound_b, a.n_codes, b.n_codes
