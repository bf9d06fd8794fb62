-- What the oldest supplier extract does to the stored history.
WITH incoming AS (SELECT * FROM staged_suppliers WHERE run = 1),
open_now AS (SELECT * FROM supplier_history WHERE valid_to IS NULL AND supplier_id IS NOT NULL),
clock AS (SELECT min(run_ts) AS run_ts FROM supplier_extracts)
SELECT 'insert' AS change_type,
    (SELECT coalesce(max(supplier_key), 0) FROM supplier_history) + row_number() OVER (ORDER BY supplier_id) AS supplier_key,
    supplier_id, supplier_name, change_hash,
    md5(concat_ws('|', length(supplier_id::TEXT), supplier_id, strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f'))) AS version_id,
    run_ts AS updated_at, run_ts AS valid_from, NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag
FROM incoming ANTI JOIN open_now USING (supplier_id, change_hash)
UNION ALL
SELECT if(i.supplier_id IS NULL, 'delete', 'update'), o.supplier_key, o.supplier_id,
    i.supplier_name, i.change_hash, o.version_id, clock.run_ts, o.valid_from, clock.run_ts, 'N'
FROM clock, open_now o LEFT JOIN incoming i ON i.supplier_id = o.supplier_id
WHERE i.change_hash IS DISTINCT FROM o.change_hash
