WITH entries AS (
    SELECT run, run_ts, next_ts, supplier_id, entry.term, entry.term_value
    FROM (SELECT *, unnest(terms) AS entry, generate_subscripts(terms, 1) AS place FROM supplier_rows)
    WHERE entry.term IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY run, supplier_id, entry.term)
)
SELECT supplier_id, term, term_value,
    md5(concat_ws('|', length(supplier_id::TEXT), supplier_id, length(term), term,
        strftime(min(run_ts), '%Y-%m-%d %H:%M:%S.%f'))) AS version_id,
    min(run_ts) AS valid_from, arg_max_null(next_ts, run) AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM (SELECT *, run - row_number() OVER (PARTITION BY supplier_id, term, term_value ORDER BY run) AS stretch FROM entries)
GROUP BY supplier_id, term, term_value, stretch
