WITH steps AS (
    SELECT
        row_number() OVER (ORDER BY stage, event_name)::INT AS step_no,
        event_name, event_role,
        count(DISTINCT nullif(session_id, '')) AS sessions,
        sessions / nullif((SELECT count(DISTINCT nullif(session_id, '')) FROM flat_events), 0)
            AS share,
        sessions / nullif(lag(sessions) OVER (ORDER BY stage, event_name), 0) AS step_ratio
    FROM flat_events JOIN event_roles ON event_name = event_type
    WHERE stage IS NOT NULL GROUP BY stage, event_name, event_role
)
SELECT
    *,
    CASE
        WHEN step_no = max(step_no) OVER () THEN NULL
        WHEN step_ratio > 1 THEN 'out_of_sequence'
        WHEN step_ratio > 0.9 THEN 'page_load'
    END AS flag,
    step_ratio IS NOT NULL AND row_number() OVER (ORDER BY step_ratio NULLS LAST, step_no) = 1
        AS biggest_leak
FROM steps
