-- The name history over all extracts: one version per stretch of consecutive runs with the same fingerprint.
SELECT row_number() OVER (ORDER BY min(run), employee_id) AS employee_key, employee_id,
    arg_min_null(employee_first_name, run) AS employee_first_name,
    arg_min_null(employee_last_name, run) AS employee_last_name,
    change_hash,
    md5(concat_ws('|', length(employee_id::TEXT), employee_id, strftime(min(run_ts), '%Y-%m-%d %H:%M:%S.%f'))) AS version_id,
    min(run_ts) AS updated_at, min(run_ts) AS valid_from, arg_max_null(next_ts, run) AS valid_to,
    if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM (SELECT *, run - row_number() OVER (PARTITION BY employee_id, change_hash ORDER BY run) AS stretch FROM staged_employees)
GROUP BY employee_id, change_hash, stretch
