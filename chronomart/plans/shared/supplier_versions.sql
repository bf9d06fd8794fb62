-- The name history over all extracts: one version per stretch of consecutive runs with the same fingerprint.
SELECT row_number() OVER (ORDER BY min(run), supplier_id) AS supplier_key, supplier_id,
    arg_min_null(supplier_name, run) AS supplier_name,
    change_hash,
    md5(concat_ws('|', length(supplier_id::TEXT), supplier_id, strftime(min(run_ts), '%Y-%m-%d %H:%M:%S.%f'))) AS version_id,
    min(run_ts) AS updated_at, min(run_ts) AS valid_from, arg_max_null(next_ts, run) AS valid_to,
    if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM (SELECT *, run - row_number() OVER (PARTITION BY supplier_id, change_hash ORDER BY run) AS stretch FROM staged_suppliers)
GROUP BY supplier_id, change_hash, stretch
