-- Uses: keyed_bits
SELECT compound_id, tox_fp, n_labels FROM keyed_bits
