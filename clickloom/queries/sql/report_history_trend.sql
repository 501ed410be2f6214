WITH dated AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS month_start,
        event_type AS step, [session_id] AS session
    FROM flat_events WHERE created_at IS NOT NULL
),
months AS (SELECT month_start, count(DISTINCT session) AS everyone FROM dated GROUP BY ALL),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY n DESC, step) AS step_no
    FROM (
        SELECT month_start, step, count(*) AS n, count(DISTINCT session) AS sessions,
            step IN ('home', 'page_view', 'session_start', 'user_engagement', 'first_visit') AS noise
        FROM dated WHERE step IS NOT NULL GROUP BY month_start, step
        QUALIFY NOT noise OR bool_and(noise) OVER (PARTITION BY month_start)
    )
),
logged AS (
    SELECT month_start, 'sessions' AS metric, NULL AS from_step, NULL AS to_step,
        everyone::DOUBLE AS value
    FROM months
    UNION ALL
    SELECT month_start, 'rate', NULL, step, sessions / everyone
    FROM steps JOIN months USING (month_start)
    UNION ALL
    SELECT month_start, 'ratio', a.step, b.step, b.sessions / a.sessions
    FROM steps AS a JOIN steps AS b USING (month_start)
    WHERE b.step_no = a.step_no + 1 OR b.step = 'purchase' AND a.step <> 'purchase'
)
SELECT *, lag(value) OVER figure AS previous_value, value - previous_value AS change
FROM logged WINDOW figure AS (PARTITION BY metric, from_step, to_step ORDER BY month_start)
