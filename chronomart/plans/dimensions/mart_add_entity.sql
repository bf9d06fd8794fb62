WITH ids AS (
    SELECT entity, run_ts, id FROM extract_ids
    UNION ALL
    SELECT 'customer', TIMESTAMP '2024-07-01', c_custkey FROM customer
), starts AS (
    SELECT 'employee' AS entity, valid_from FROM employee_versions
    UNION ALL
    SELECT 'supplier', valid_from FROM supplier_versions
    UNION ALL
    SELECT 'customer', TIMESTAMP '2024-07-01' FROM customer
), runs AS (
    SELECT entity, run_ts, if(entity = 'customer', 'c_custkey', entity || '_id') AS id_column, sum(n) AS source_rows,
        count(id) FILTER (n > 1) AS repeated, coalesce(sum(n) FILTER (id IS NULL), 0) AS missing
    FROM (SELECT entity, run_ts, id, count(*) AS n FROM ids GROUP BY ALL)
    GROUP BY entity, run_ts
), outcomes(entity, run_ts, model, test, column_name, rows_tested, failures) AS (
    SELECT entity, run_ts, 'stg_' || entity, 'unique', id_column, source_rows, repeated FROM runs
    UNION ALL
    SELECT entity, run_ts, 'stg_' || entity, 'not_null', id_column, source_rows, missing FROM runs
    UNION ALL
    SELECT entity, run_ts, 'dim_' || entity, 'primary_key', entity || '_key',
        (SELECT count(*) + 1 FROM starts s WHERE s.entity = r.entity AND valid_from <= run_ts), 0
    FROM runs r
)
SELECT *, failures = 0 AS passed FROM outcomes
