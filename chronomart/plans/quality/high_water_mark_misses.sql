WITH loads AS (
    SELECT load_date, (SELECT max(changed_at) FROM supplier_changes WHERE received_at::DATE < load_date) AS mark
    FROM (SELECT DISTINCT received_at::DATE AS load_date FROM supplier_changes)
)
SELECT DISTINCT change_id, supplier_id, load_date, mark, epoch_us(mark) - epoch_us(changed_at) AS behind_micros
FROM supplier_changes JOIN loads ON load_date = received_at::DATE
WHERE changed_at <= mark
