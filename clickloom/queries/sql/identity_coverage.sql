WITH logins AS (
    SELECT dataset, nullif(login, '') AS login, event_name FROM export_rows
    UNION ALL
    SELECT 'flat_events', user_id::VARCHAR, event_type FROM flat_events
)
SELECT
    site.dataset,
    count(logins.dataset) AS events,
    count(login) / nullif(events, 0) AS fill_rate,
    count(DISTINCT login) AS login_ids,
    count(DISTINCT login) FILTER (event_name = goal) AS buyer_ids,
    CASE login_ids WHEN 0 THEN 'empty' WHEN buyer_ids THEN 'buyers_only' ELSE 'usable' END
        AS pattern,
    if(pattern = 'usable', 'PASS', otherwise) AS verdict
FROM (VALUES
    ('shop_export', 'purchase', 'NOTE'),
    ('saas_export', 'subscribe', 'FAIL'),
    ('flat_events', 'purchase', 'NOTE')
) AS site(dataset, goal, otherwise)
LEFT JOIN logins ON logins.dataset = site.dataset
GROUP BY site.dataset, otherwise
