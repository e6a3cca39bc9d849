-- Uses: export_assays, merge_assays
SELECT 'run_25' AS run_id, 'chembl/assays.parquet' AS artefact, count(*) AS n_rows,
    count(DISTINCT compound_id) AS n_compounds
FROM export_assays
UNION ALL
SELECT 'run_25', 'chembl/assays_processed.parquet', count(*), count(DISTINCT compound_id)
FROM process_assays
UNION ALL
SELECT 'run_25', 'chembl/compounds.parquet', count(*), count(DISTINCT compound_id)
FROM sdf_to_compounds
UNION ALL
SELECT 'run_25', 'merged_data.parquet', count(*), count(DISTINCT compound_id)
FROM merge_assays
