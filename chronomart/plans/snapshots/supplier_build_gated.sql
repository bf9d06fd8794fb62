WITH passing AS (
    SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run, lead(run_ts) OVER (ORDER BY run_ts) AS next_ts
    FROM supplier_extracts GROUP BY run_ts HAVING count(*) = count(DISTINCT supplier_id)
), stretched AS (
    SELECT p.*, supplier_id, supplier_name, change_hash,
        p.run - row_number() OVER (PARTITION BY supplier_id, change_hash ORDER BY p.run) AS stretch
    FROM staged_suppliers s JOIN passing p ON p.run_ts = s.run_ts
)
SELECT row_number() OVER (ORDER BY min(run), supplier_id) AS supplier_key, supplier_id,
    arg_min_null(supplier_name, run) AS supplier_name,
    min(run_ts) AS valid_from, arg_max_null(next_ts, run) AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM stretched
GROUP BY supplier_id, change_hash, stretch
