-- Uses: fingerprints
SELECT code, count(*) AS support, sum(n)::BIGINT AS total
FROM fingerprints
WHERE dataset = 'ChEMBL'
GROUP BY code
