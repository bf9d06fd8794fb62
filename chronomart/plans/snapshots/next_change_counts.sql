SELECT 'employee' AS entity, change_type, count(*) AS actions FROM employee_actions GROUP BY change_type
UNION ALL
SELECT 'supplier', change_type, count(*) FROM supplier_actions GROUP BY change_type
