WITH revenue AS (
    SELECT run, employee_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM order_lines)
    JOIN employee_runs ON (run = 1 OR run_ts <= ordered_at) AND ordered_at < coalesce(next_ts, 'infinity')
    GROUP BY ALL
)
SELECT run_ts, ancestor_id AS employee_id, count(*) AS team_size,
    coalesce(sum(amount) FILTER (distance = 0), 0)::DECIMAL(22, 2) AS own_amount,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS team_amount
FROM ancestry LEFT JOIN revenue USING (run, employee_id)
GROUP BY run_ts, ancestor_id
