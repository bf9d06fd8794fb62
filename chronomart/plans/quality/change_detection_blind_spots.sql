WITH described AS (
    SELECT r.run, r.run_ts, r.employee_id, r.modified_at, s.change_hash,
        [r.employee_first_name, r.employee_last_name] AS raw, [s.employee_first_name, s.employee_last_name] AS staged
    FROM employee_rows r JOIN staged_employees s USING (run, employee_id)
)
SELECT n.run_ts, n.employee_id, n.change_hash <> o.change_hash AS seen_by_hash,
    n.staged IS DISTINCT FROM o.staged AS seen_by_staged_names,
    coalesce(n.modified_at > o.modified_at, false) AS seen_by_timestamp
FROM described n JOIN described o ON o.employee_id = n.employee_id AND o.run = n.run - 1
WHERE n.raw IS DISTINCT FROM o.raw
