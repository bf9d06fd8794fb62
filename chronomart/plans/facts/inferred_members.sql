SELECT (SELECT coalesce(max(supplier_key), 0) FROM supplier_history) + row_number() OVER (ORDER BY supplier_id) AS supplier_key,
    supplier_id, 'N/A' AS supplier_name, min(coalesce(ordered_at, loaded_at)) AS valid_from,
    NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag, count(DISTINCT line_id) AS line_count
FROM order_lines ANTI JOIN supplier_history USING (supplier_id)
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
