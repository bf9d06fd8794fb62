-- The rows that count, staged. DuckDB's `upper` maps single characters only, so the sharp s is spelled out.
SELECT run, run_ts, next_ts, supplier_id, upper(replace(supplier_name, 'ß', 'SS')) AS supplier_name, change_hash
FROM supplier_rows s JOIN fingerprints f ON f.id = s.supplier_id
    AND f.first_name IS NOT DISTINCT FROM s.supplier_name
    AND f.last_name IS NULL
