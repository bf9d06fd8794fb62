SELECT entity, row_id, column_name, run_ts, count(*) AS copies
FROM (
    SELECT *, entity || '_id' AS column_name FROM extract_ids WHERE id IS NULL
    UNION ALL
    SELECT *, if(entity = 'employee', 'employee_first_name', 'supplier_name') FROM extract_ids WHERE names[1] IS NULL
    UNION ALL
    SELECT *, 'employee_last_name' FROM extract_ids WHERE entity = 'employee' AND names[2] IS NULL
)
GROUP BY ALL
