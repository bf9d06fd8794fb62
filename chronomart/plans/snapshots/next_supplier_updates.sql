SELECT * FROM supplier_actions WHERE change_type = 'update'
