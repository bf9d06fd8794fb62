SELECT * FROM added_by_pending
