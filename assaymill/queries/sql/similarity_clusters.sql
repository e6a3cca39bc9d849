-- Uses: relatives, sdf_to_compounds
WITH RECURSIVE linked AS (
    SELECT compound_id, compound_id AS source FROM sdf_to_compounds
    UNION
    SELECT relative_id, source FROM linked JOIN relatives USING (compound_id)
)
SELECT compound_id, min(source) AS cluster_key, count(*) AS cluster_size
FROM linked
GROUP BY compound_id
