WITH leak AS (
    SELECT step_no, sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) AS kept
    FROM shop_stage_funnel WHERE event_name <> 'select_item'
    QUALIFY kept IS NOT NULL ORDER BY kept, step_no LIMIT 1
)
SELECT
    step_no, event_name, event_role, sessions,
    sessions / nullif((SELECT count(*) FROM shop_sessions), 0) AS share,
    step_ratio,
    CASE
        WHEN step_no = max(step_no) OVER () THEN NULL
        WHEN step_ratio > 1 THEN 'out_of_sequence'
        WHEN step_ratio > 0.9 THEN 'page_load'
    END AS flag,
    step_no IN (SELECT step_no FROM leak) AS biggest_leak
FROM shop_stage_funnel
