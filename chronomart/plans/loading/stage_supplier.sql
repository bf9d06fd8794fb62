SELECT row_id, run_ts, supplier_id, upper(replace(supplier_name, 'ß', 'SS')) AS supplier_name, change_hash
FROM supplier_extracts s JOIN fingerprints f ON f.id IS NOT DISTINCT FROM s.supplier_id
    AND f.first_name IS NOT DISTINCT FROM s.supplier_name
    AND f.last_name IS NULL
