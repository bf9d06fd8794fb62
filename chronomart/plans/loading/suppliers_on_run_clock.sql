SELECT TIMESTAMP '2024-07-01' AS run_ts, supplier_id, supplier_name
FROM supplier_extracts s
WHERE s.run_ts = (SELECT max(run_ts) FROM supplier_extracts)
