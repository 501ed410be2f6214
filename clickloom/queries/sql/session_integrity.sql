WITH sizes AS (
    SELECT dataset, events FROM export_sessions
    UNION ALL
    SELECT 'flat_events', count(*) FROM flat_events WHERE session_id <> '' GROUP BY session_id
)
SELECT
    dataset,
    count(events) AS sessions,
    count(*) FILTER (events = 1) / nullif(sessions, 0) AS single_event_share,
    count(*) FILTER (events > 100) / nullif(sessions, 0) AS long_share,
    max(events) AS max_events,
    single_event_share <= 0.10 AND long_share <= 0.05 AS passed
FROM (SELECT unnest(['shop_export', 'saas_export', 'flat_events']) AS dataset)
LEFT JOIN sizes USING (dataset)
GROUP BY dataset
