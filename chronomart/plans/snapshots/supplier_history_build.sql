SELECT * EXCLUDE (change_hash) FROM supplier_versions
