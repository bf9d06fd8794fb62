SELECT * FROM supplier_actions
