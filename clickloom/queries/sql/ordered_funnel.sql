WITH RECURSIVE steps AS (
    FROM (VALUES
        (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'),
        (4, 'begin_checkout'), (5, 'add_payment_info'), (6, 'purchase')
    ) AS t(step_no, step)
),
marks AS (
    SELECT session, step_no, ts FROM shop JOIN steps ON step = event_name
    WHERE session IS NOT NULL AND ts IS NOT NULL
),
reached AS (
    SELECT session, step_no, min(ts) AS ts, NULL::BIGINT AS wait
    FROM marks WHERE step_no = 1 GROUP BY session, step_no
    UNION ALL
    SELECT marks.session, marks.step_no, min(marks.ts), min(marks.ts - reached.ts)
    FROM reached JOIN marks
        ON marks.session = reached.session AND marks.step_no = reached.step_no + 1
        AND marks.ts >= reached.ts
    GROUP BY ALL
)
SELECT
    step_no, step,
    (SELECT count(DISTINCT session) FROM marks WHERE marks.step_no = steps.step_no) AS present,
    count(ts) AS in_order,
    median(wait) / 1e6 AS median_seconds
FROM steps LEFT JOIN reached USING (step_no) GROUP BY step_no, step
