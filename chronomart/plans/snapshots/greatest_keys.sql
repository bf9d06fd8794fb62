SELECT 'employee' AS entity, coalesce(max(employee_key), 0) AS max_key FROM employee_history
UNION ALL
SELECT 'supplier', coalesce(max(supplier_key), 0) FROM supplier_history
