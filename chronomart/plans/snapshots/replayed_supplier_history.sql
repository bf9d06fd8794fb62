SELECT * FROM supplier_versions
