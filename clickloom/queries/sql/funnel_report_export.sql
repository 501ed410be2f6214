WITH june AS (FROM shop WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'),
named AS (
    SELECT
        event_name AS step, count(*) AS n,
        step IN ('home', 'page_view', 'session_start', 'user_engagement', 'first_visit') AS noise
    FROM june WHERE event_name IS NOT NULL GROUP BY event_name
),
steps AS (
    SELECT step, row_number() OVER (ORDER BY n DESC, step)::INT AS step_no
    FROM named WHERE NOT noise OR (SELECT bool_and(noise) FROM named)
),
segments AS (
    SELECT
        list_distinct(list(event_name)) AS names,
        unnest(['baseline', 'traffic_source', 'browser', 'state']) AS section,
        unnest([
            NULL,
            any_value(source ORDER BY ts NULLS LAST, source),
            any_value(browser ORDER BY ts NULLS LAST, browser),
            any_value(state ORDER BY ts NULLS LAST, state)
        ]) AS segment
    FROM june GROUP BY sid
),
counts AS (
    SELECT
        section, segment, step_no, step,
        count(*) AS base, count(*) FILTER (step IN names) AS reached
    FROM segments, steps GROUP BY section, segment, step_no, step
    QUALIFY section <> 'state' OR base >= 100 AND row_number()
        OVER (PARTITION BY section, step ORDER BY base DESC, segment NULLS LAST) <= 15
    UNION ALL
    SELECT
        'users', source, step_no, step,
        count(DISTINCT user_key), count(DISTINCT user_key) FILTER (event_name = step)
    FROM june, (FROM steps ORDER BY step_no DESC LIMIT 1) GROUP BY source, step_no, step
)
SELECT *, reached / nullif(base, 0) AS rate FROM counts
