-- Follows each employee from run to run, carrying the open version along.
WITH RECURSIVE dated AS (SELECT *, coalesce(modified_at, run_ts) AS version_time FROM employee_rows),
walk AS (
    SELECT employee_id, run, next_ts, run AS opened, version_time AS valid_from
    FROM dated d WHERE NOT EXISTS (FROM dated p WHERE p.employee_id = d.employee_id AND p.run = d.run - 1)
    UNION ALL
    SELECT d.employee_id, d.run, d.next_ts, if(d.version_time > w.valid_from, d.run, w.opened),
        greatest(d.version_time, w.valid_from)
    FROM walk w JOIN dated d ON d.employee_id = w.employee_id AND d.run = w.run + 1
), lasts AS (SELECT * FROM walk QUALIFY run = max(run) OVER (PARTITION BY employee_id, opened))
SELECT l.employee_id, opening.run_ts AS opened_run, opening.employee_last_name, opening.department, l.valid_from,
    coalesce(successor.version_time, l.next_ts) AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM lasts l
JOIN dated opening ON opening.employee_id = l.employee_id AND opening.run = l.opened
LEFT JOIN dated successor ON successor.employee_id = l.employee_id AND successor.run = l.run + 1
