-- The stored supplier history after the run of the oldest extract.
SELECT h.* REPLACE (coalesce(a.valid_to, h.valid_to) AS valid_to, coalesce(a.current_flag, h.current_flag) AS current_flag)
FROM supplier_history h LEFT JOIN supplier_actions a ON a.supplier_key = h.supplier_key
UNION ALL
SELECT * EXCLUDE (change_type) FROM supplier_actions WHERE change_type = 'insert'
