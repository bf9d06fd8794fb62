-- What the oldest employee extract does to the stored history.
WITH incoming AS (SELECT * FROM staged_employees WHERE run = 1),
open_now AS (SELECT * FROM employee_history WHERE valid_to IS NULL AND employee_id IS NOT NULL),
clock AS (SELECT min(run_ts) AS run_ts FROM employee_extracts)
SELECT 'insert' AS change_type,
    (SELECT coalesce(max(employee_key), 0) FROM employee_history) + row_number() OVER (ORDER BY employee_id) AS employee_key,
    employee_id, employee_first_name, employee_last_name, change_hash,
    run_ts AS updated_at, run_ts AS valid_from, NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag
FROM incoming ANTI JOIN open_now USING (employee_id, change_hash)
UNION ALL
SELECT if(i.employee_id IS NULL, 'delete', 'update'), o.employee_key, o.employee_id,
    i.employee_first_name, i.employee_last_name, i.change_hash, clock.run_ts, o.valid_from, clock.run_ts, 'N'
FROM clock, open_now o LEFT JOIN incoming i ON i.employee_id = o.employee_id
WHERE i.change_hash IS DISTINCT FROM o.change_hash
