-- Uses: shared_codes
SELECT compound_a, compound_b, n_shared, n_union, similarity
FROM shared_codes
WHERE dataset = 'ChEMBL' AND compound_a < compound_b AND 10 * n_shared >= 7 * n_union
