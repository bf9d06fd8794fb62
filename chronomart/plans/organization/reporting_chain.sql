WITH farthest AS (SELECT * FROM ancestry QUALIFY distance = max(distance) OVER (PARTITION BY run, employee_id))
SELECT f.run_ts, f.employee_id,
    CASE WHEN f.manager_id IS NULL THEN 'top' WHEN m.employee_id IS NULL THEN 'broken' ELSE 'cycle' END AS status,
    if(status = 'cycle', NULL, f.ancestor_id) AS root_id, if(status = 'cycle', NULL, f.distance) AS depth
FROM farthest f LEFT JOIN employee_rows m ON m.run = f.run AND m.employee_id = f.manager_id
