-- The one row that counts per run and supplier.
SELECT * FROM supplier_extracts JOIN supplier_runs USING (run_ts)
WHERE supplier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_ts, supplier_id ORDER BY row_id DESC) = 1
