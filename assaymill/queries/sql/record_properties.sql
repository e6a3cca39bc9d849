-- Uses: record_lines
WITH numbered AS (
    SELECT dataset, record_id, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM record_lines
),
ends AS (
    SELECT dataset, record_id, min(line_no) AS end_no
    FROM numbered
    WHERE line_no > 4 AND line = 'M  END'
    GROUP BY ALL
),
tails AS (
    SELECT dataset, record_id, line, line_no,
        sum((line = '')::INT) OVER (PARTITION BY dataset, record_id ORDER BY line_no)
            AS block_no
    FROM numbered JOIN ends USING (dataset, record_id)
    WHERE line_no > end_no
),
blocks AS (
    SELECT dataset, record_id, block_no, list(line ORDER BY line_no) AS lines
    FROM tails
    WHERE line != ''
    GROUP BY ALL
)
SELECT dataset, record_id, regexp_extract(lines[1], '<([^>]*)>', 1) AS tag,
    arg_min(coalesce(array_to_string(lines[2:], E'\n'), ''), block_no) AS prop_value,
    count(*)::INT AS n_blocks
FROM blocks
WHERE lines[1] LIKE '>%<%>%'
GROUP BY ALL
