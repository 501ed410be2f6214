WITH steps AS (
    SELECT event_name, row_number() OVER (ORDER BY stage, event_name)::INT AS step_no
    FROM event_roles SEMI JOIN shop_inventory USING (event_name) WHERE stage IN (1, 2, 4, 5, 7, 8)
)
SELECT
    date_trunc('week', first_day)::DATE AS week_start, step_no, event_name,
    count(*) FILTER (event_name IN names) AS sessions,
    sessions / count(*) AS share,
    sessions / nullif(lag(sessions) OVER (PARTITION BY week_start ORDER BY step_no), 0)
        AS step_ratio
FROM shop_sessions, steps GROUP BY week_start, step_no, event_name
