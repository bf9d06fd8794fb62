SELECT employee_key, employee_id,
    coalesce(strftime(valid_to - INTERVAL 1 MILLISECOND, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 23:59:59.999000') AS valid_to
FROM employee_history
UNION ALL
SELECT 0, 0, '9999-12-31 23:59:59.999000'
