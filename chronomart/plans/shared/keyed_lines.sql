-- Each order line once, with the greatest key of the versions that cover its time, or 0.
SELECT *,
    (SELECT coalesce(max(key), 0) FROM stored_versions
     WHERE entity = 'employee' AND id = employee_id AND valid_from <= ordered_at AND ordered_at < valid_until) AS employee_key,
    (SELECT coalesce(max(key), 0) FROM stored_versions
     WHERE entity = 'supplier' AND id = supplier_id AND valid_from <= ordered_at AND ordered_at < valid_until) AS supplier_key
FROM (SELECT DISTINCT * FROM order_lines)
