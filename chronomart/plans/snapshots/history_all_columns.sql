WITH states AS (
    SELECT *, to_json((supplier_name, tax_code, buyer_id, credit_limit::TEXT, lead_days, rating, is_active,
        address, categories, list_sort(terms), notes))::TEXT AS state
    FROM supplier_rows
)
SELECT row_number() OVER (ORDER BY min(run), supplier_id) AS supplier_key, supplier_id, arg_min(row_id, run) AS row_id,
    min(run_ts) AS valid_from, arg_max_null(next_ts, run) AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM (SELECT *, run - row_number() OVER (PARTITION BY supplier_id, state ORDER BY run) AS stretch FROM states)
GROUP BY supplier_id, state, stretch
