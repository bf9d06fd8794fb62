WITH versions AS (
    SELECT 'employee' AS entity, employee_id AS id, valid_from, valid_to FROM employee_versions
    UNION ALL
    SELECT 'supplier', supplier_id, valid_from, valid_to FROM supplier_versions
), linked AS (
    SELECT *, coalesce(valid_from = lag(valid_to) OVER (PARTITION BY entity, id ORDER BY valid_from), false) AS replaces
    FROM versions
), runs AS (
    SELECT entity, run_ts, count(*) AS source_rows, count(*) - count(DISTINCT id) AS rejected_rows
    FROM extract_ids GROUP BY ALL
)
SELECT entity, run_ts, source_rows, rejected_rows,
    count(*) FILTER (valid_from = run_ts AND NOT replaces) AS added,
    count(*) FILTER (valid_from = run_ts AND replaces) AS changed,
    count(*) FILTER (valid_to = run_ts) - changed AS deleted,
    count(*) FILTER (valid_from <= run_ts) + 1 AS dimension_rows,
    dimension_rows - count(*) FILTER (valid_to <= run_ts) AS current_rows,
    dimension_rows - 1 AS max_key
FROM runs LEFT JOIN linked USING (entity)
GROUP BY entity, run_ts, source_rows, rejected_rows
