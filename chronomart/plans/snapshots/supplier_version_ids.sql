SELECT supplier_key,
    md5(concat_ws('|', length(supplier_id::TEXT), supplier_id, strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'))) AS version_id
FROM supplier_history
