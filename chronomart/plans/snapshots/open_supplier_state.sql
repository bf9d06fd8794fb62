SELECT * FROM supplier_history WHERE valid_to IS NULL
