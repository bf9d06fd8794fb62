SELECT * EXCLUDE (employee_first_name, change_hash, version_id) REPLACE (
    coalesce(strftime(valid_to - INTERVAL 1 MILLISECOND, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 23:59:59.999000') AS valid_to)
FROM employee_history
UNION ALL
SELECT 0, -1, 'UNKNOWN', TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01', '9999-12-31 23:59:59.999000', 'Y'
