WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY valid_from, supplier_key)::INT AS version_number
    FROM supplier_history
)
SELECT v.supplier_key, v.supplier_id, v.version_number, v.supplier_name,
    arg_max_null(o.supplier_name, o.version_number)
        FILTER (o.version_number < v.version_number AND o.supplier_name IS DISTINCT FROM v.supplier_name) AS previous_name,
    arg_max_null(o.supplier_name, o.version_number) AS latest_name,
    bool_and(o.valid_to IS NOT NULL) AS is_deleted
FROM numbered v JOIN numbered o ON o.supplier_id = v.supplier_id
GROUP BY ALL
