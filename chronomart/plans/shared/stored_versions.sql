-- Both stored histories as one table. `valid_until` is the end with infinity for null.
SELECT *, coalesce(valid_to, 'infinity') AS valid_until FROM (
    SELECT 'employee' AS entity, employee_key AS key, employee_id AS id,
        change_hash, version_id, valid_from, valid_to, current_flag
    FROM employee_history
    UNION ALL
    SELECT 'supplier', supplier_key, supplier_id, change_hash, version_id, valid_from, valid_to, current_flag
    FROM supplier_history
)
