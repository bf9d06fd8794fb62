WITH named AS (
    SELECT supplier_key, supplier_name,
        first_value(supplier_name) OVER (PARTITION BY supplier_id ORDER BY valid_from DESC, supplier_key DESC) AS latest_name
    FROM supplier_history
    UNION ALL
    SELECT 0, 'N/A', 'N/A'
)
SELECT year(ordered_at)::INT AS order_year, supplier_key, supplier_name AS name_then, latest_name AS name_now,
    count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
FROM keyed_lines JOIN named USING (supplier_key)
GROUP BY ALL
