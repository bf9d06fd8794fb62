SELECT employee_key, employee_id, employee_first_name, employee_last_name, updated_at, valid_from,
    coalesce(strftime(valid_to - INTERVAL 1 MILLISECOND, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 23:59:59.999000') AS valid_to,
    current_flag
FROM employee_history
UNION ALL
SELECT 0, 0, 'N/A', 'N/A', TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01', '9999-12-31 23:59:59.999000', 'Y'
