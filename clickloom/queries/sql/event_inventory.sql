WITH counts AS (
    SELECT
        event_type, count(*) AS n,
        event_type IN ('home', 'page_view', 'session_start', 'user_engagement', 'first_visit')
            AS noise
    FROM flat_window GROUP BY event_type
),
steps AS (
    SELECT event_type, row_number() OVER (ORDER BY n DESC, event_type)::INT AS step_no
    FROM counts WHERE event_type IS NOT NULL AND (NOT noise OR (SELECT bool_and(noise) FROM counts))
)
SELECT event_type, n, round(1000 * n / sum(n) OVER ()) / 10 AS pct, step_no
FROM counts LEFT JOIN steps USING (event_type)
