-- Uses: similar_pairs
SELECT compound_a AS compound_id, compound_b AS relative_id, similarity FROM similar_pairs
UNION ALL
SELECT compound_b, compound_a, similarity FROM similar_pairs
