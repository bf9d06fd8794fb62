SELECT supplier_key, updated_at, valid_from,
    coalesce(strftime(valid_to - INTERVAL 1 MILLISECOND, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 23:59:59.999000') AS valid_to,
    current_flag
FROM supplier_history
