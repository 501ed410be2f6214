WITH named AS (
    SELECT
        event_type AS step, count(*) AS n,
        step IN ('home', 'page_view', 'session_start', 'user_engagement', 'first_visit') AS noise
    FROM flat_window WHERE event_type IS NOT NULL GROUP BY event_type
),
steps AS (
    SELECT step, row_number() OVER (ORDER BY n DESC, step)::INT AS step_no
    FROM named WHERE NOT noise OR (SELECT bool_and(noise) FROM named)
),
counts AS (
    SELECT
        if(dimension = 'all', 'baseline', dimension) AS section, segment, step_no, step,
        count(*) AS base, count(*) FILTER (step IN names) AS reached
    FROM flat_segments, steps GROUP BY dimension, segment, step_no, step
    QUALIFY dimension <> 'state' OR base >= 100 AND row_number()
        OVER (PARTITION BY dimension, step ORDER BY base DESC, segment NULLS LAST) <= 15
    UNION ALL
    SELECT
        'users', traffic_source, step_no, step,
        count(DISTINCT user_id), count(DISTINCT user_id) FILTER (event_type = step)
    FROM flat_window, (FROM steps ORDER BY step_no DESC LIMIT 1)
    GROUP BY traffic_source, step_no, step
)
SELECT *, reached / nullif(base, 0) AS rate FROM counts
