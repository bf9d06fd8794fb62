SELECT row_id, run_ts, employee_id,
    upper(replace(employee_first_name, 'ß', 'SS')) AS employee_first_name,
    upper(replace(employee_last_name, 'ß', 'SS')) AS employee_last_name,
    change_hash
FROM employee_extracts e JOIN fingerprints f ON f.id IS NOT DISTINCT FROM e.employee_id
    AND f.first_name IS NOT DISTINCT FROM e.employee_first_name
    AND f.last_name IS NOT DISTINCT FROM e.employee_last_name
