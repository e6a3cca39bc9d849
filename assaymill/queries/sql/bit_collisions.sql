-- Uses: fingerprints
WITH folded AS (
    SELECT *, ('0x' || code[1:8])::BIGINT % width AS bit_no
    FROM (
        SELECT compound_id, code, unnest([1024, 2048, 4096, 16384]) AS width
        FROM fingerprints
        WHERE dataset = 'ChEMBL'
    )
),
overall AS (
    SELECT width, sum(n) AS n_codes, count(*) AS n_bits, max(n) AS max_codes
    FROM (SELECT width, bit_no, count(DISTINCT code) AS n FROM folded GROUP BY ALL)
    GROUP BY width
),
inside AS (
    SELECT width, count(*) FILTER (lost > 0) AS n_compounds_hit, sum(lost) AS n_lost
    FROM (
        SELECT width, compound_id, count(*) - count(DISTINCT bit_no) AS lost
        FROM folded
        GROUP BY ALL
    )
    GROUP BY width
)
SELECT width, coalesce(COLUMNS(* EXCLUDE (width)), 0)::BIGINT
FROM (SELECT unnest([1024, 2048, 4096, 16384]) AS width)
LEFT JOIN overall USING (width)
LEFT JOIN inside USING (width)
