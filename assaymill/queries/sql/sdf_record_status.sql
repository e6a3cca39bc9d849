-- Uses: checked_records
SELECT record_id, status, compound_id FROM checked_records WHERE dataset = 'ChEMBL'
