SELECT * FROM supplier_history WHERE valid_to > TIMESTAMP '2023-07-01' OR (valid_to IS NULL AND valid_from > TIMESTAMP '2023-07-01')
