-- Uses: record_properties
SELECT record_id, tag, prop_value, n_blocks FROM record_properties WHERE dataset = 'ChEMBL'
