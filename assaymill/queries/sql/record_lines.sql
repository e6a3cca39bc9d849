-- The lines of the release's records and of the screening collection's blocks.
SELECT *, string_split(replace(record_text, E'\r\n', E'\n'), E'\n') AS lines
FROM (
    SELECT 'ChEMBL' AS dataset, record_id, record_text FROM sdf_records
    UNION ALL
    SELECT 'screen', substance_id, mol_block FROM screen_compounds
)
