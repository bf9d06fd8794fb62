SELECT row_number() OVER (ORDER BY run, supplier_id) AS supplier_key, supplier_id, supplier_name, run_ts AS valid_from,
    lead(run_ts) OVER (PARTITION BY supplier_id ORDER BY run) AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM (
    SELECT * FROM staged_suppliers
    QUALIFY change_hash IS DISTINCT FROM lag(change_hash) OVER (PARTITION BY supplier_id ORDER BY run)
)
