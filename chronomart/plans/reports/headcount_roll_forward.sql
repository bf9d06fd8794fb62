WITH months AS (
    SELECT unnest(['employee', 'supplier']) AS entity, opens_at, opens_at + INTERVAL 1 MONTH AS closes_at
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH) series(opens_at)
), presence AS (
    SELECT m.entity, opens_at, id,
        bool_or(valid_from <= opens_at AND opens_at < valid_until) AS at_opening,
        bool_or(valid_from <= closes_at AND closes_at < valid_until) AS at_closing
    FROM months m LEFT JOIN stored_versions v ON v.entity = m.entity AND v.id IS NOT NULL
    GROUP BY ALL
)
SELECT entity, opens_at::DATE AS month_start, count(*) FILTER (at_opening) AS opening,
    count(*) FILTER (at_closing AND NOT at_opening) AS joined,
    count(*) FILTER (at_opening AND NOT at_closing) AS departed, count(*) FILTER (at_closing) AS closing
FROM presence
GROUP BY ALL
