SELECT supplier_key, supplier_id, supplier_name, updated_at, valid_from,
    coalesce(strftime(valid_to - INTERVAL 1 MILLISECOND, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 23:59:59.999000') AS valid_to,
    current_flag, false AS is_unknown
FROM supplier_versions
UNION ALL
SELECT 0, 0, 'N/A', min(run_ts), min(run_ts), '9999-12-31 23:59:59.999000', 'Y', true FROM supplier_extracts
