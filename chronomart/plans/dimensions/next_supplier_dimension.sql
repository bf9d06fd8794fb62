WITH changed AS (
    SELECT * FROM supplier_history_next WHERE coalesce(valid_to, valid_from) > (
        SELECT coalesce(max(coalesce(valid_to - INTERVAL 1 MILLISECOND, valid_from)), '-infinity') FROM supplier_history)
)
SELECT * EXCLUDE (change_hash, version_id) REPLACE (
    coalesce(strftime(valid_to - INTERVAL 1 MILLISECOND, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 23:59:59.999000') AS valid_to)
FROM (FROM changed UNION ALL FROM supplier_history ANTI JOIN changed USING (supplier_key))
UNION ALL
SELECT 0, 0, 'N/A', TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01', '9999-12-31 23:59:59.999000', 'Y'
