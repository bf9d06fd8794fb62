SELECT run_ts, supplier_id, supplier_name, change_hash FROM staged_suppliers
