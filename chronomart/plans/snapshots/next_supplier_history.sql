SELECT * FROM supplier_history_next
