SELECT row_number() OVER (ORDER BY employee_id) AS employee_key,
    employee_id, employee_first_name, employee_last_name, change_hash,
    md5(concat_ws('|', length(employee_id::TEXT), employee_id, strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f'))) AS version_id,
    run_ts AS updated_at, run_ts AS valid_from, NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag
FROM staged_employees
WHERE next_ts IS NULL
