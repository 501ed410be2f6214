WITH days AS (
    SELECT
        event_name, param_key, day,
        count(*) FILTER (NOT carried) AS lacking,
        20 * lacking > count(*) AS bad,
        row_number() OVER (PARTITION BY event_name, param_key ORDER BY day) AS day_no,
        count(*) OVER (PARTITION BY event_name, param_key) AS all_days
    FROM expectations WHERE dataset = 'shop_export' GROUP BY event_name, param_key, day
),
runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY event_name, param_key ORDER BY day) AS run
    FROM days WHERE bad
)
SELECT
    event_name, param_key, min(day) AS first_date, max(day) AS last_date, count(*) AS bad_days,
    sum(lacking)::BIGINT AS rows_lacking, max(day_no) < max(all_days) AS recovered
FROM runs GROUP BY event_name, param_key, run HAVING min(day_no) > 1
