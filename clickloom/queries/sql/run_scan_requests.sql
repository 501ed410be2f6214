WITH requests AS (
    SELECT
        request_id,
        coalesce(dataset, 'flat_events') AS wanted,
        list_transform(
            [coalesce(start_date, '2026-02-17'), coalesce(end_date, '2026-08-16')],
            lambda d: if(regexp_full_match(d, '\d{4}-\d\d-\d\d'), try_cast(d AS DATE), NULL)
        ) AS days,
        wanted IN ('flat_events', 'shop_export', 'saas_export') AND list_count(days) = 2 AS valid
    FROM scan_requests
),
scanned AS (
    SELECT request_id, event_name, session_id
    FROM requests
    JOIN (
        SELECT dataset, day, event_name, sid::VARCHAR AS session_id FROM export_rows
        UNION ALL
        SELECT 'flat_events', make_timestamp(epoch_us(created_at))::DATE, event_type, session_id
        FROM flat_events
    ) ON valid AND dataset = wanted AND day BETWEEN days[1] AND days[2]
),
totals AS (SELECT request_id, count(DISTINCT [session_id]) AS sessions FROM scanned GROUP BY ALL),
steps AS (
    SELECT
        request_id, event_name AS step, count(*) AS n, count(DISTINCT [session_id]) AS reached,
        step IN ('home', 'page_view', 'session_start', 'user_engagement', 'first_visit') AS noise
    FROM scanned WHERE event_name IS NOT NULL GROUP BY request_id, event_name
    QUALIFY NOT noise OR bool_and(noise) OVER (PARTITION BY request_id)
),
funnels AS (
    SELECT
        request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY n DESC, step)::INT AS step_no,
        step, sessions, reached / sessions AS rate
    FROM steps JOIN totals USING (request_id)
)
SELECT request_id, if(valid, 'done', 'rejected') AS status, step_no, step, sessions, rate
FROM requests LEFT JOIN funnels USING (request_id)
