SELECT supplier_id, max(coalesce(valid_to, valid_from)) AS last_event FROM supplier_history GROUP BY supplier_id
