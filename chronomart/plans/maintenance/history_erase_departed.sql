SELECT employee_key, employee_id, if(erased, 'N/A', employee_first_name) AS employee_first_name,
    if(erased, 'N/A', employee_last_name) AS employee_last_name, if(erased, 0, change_hash) AS change_hash,
    valid_from, valid_to, erased
FROM (
    SELECT *, employee_id IS NOT NULL
        AND max(coalesce(valid_to, 'infinity')) OVER (PARTITION BY employee_id) < TIMESTAMP '2023-01-01' AS erased
    FROM employee_history
)
