-- The ids and raw names of both sources as one table.
SELECT 'employee' AS entity, run_ts, row_id, employee_id AS id, [employee_first_name, employee_last_name] AS names
FROM employee_extracts
UNION ALL
SELECT 'supplier', run_ts, row_id, supplier_id, [supplier_name] FROM supplier_extracts
