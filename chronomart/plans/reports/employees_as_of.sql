SELECT as_of, employee_id, employee_key, employee_first_name, employee_last_name
FROM generate_series(TIMESTAMP '2021-04-01', TIMESTAMP '2024-01-01', INTERVAL 3 MONTH) quarters(as_of)
JOIN employee_history ON valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
WHERE employee_id IS NOT NULL
QUALIFY employee_key = max(employee_key) OVER (PARTITION BY as_of, employee_id)
