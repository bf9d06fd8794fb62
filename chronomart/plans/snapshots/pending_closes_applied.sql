SELECT * FROM closed_by_pending
