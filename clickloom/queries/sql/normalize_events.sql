SELECT
    'flat_events' AS dataset, make_timestamp(epoch_us(created_at)) AS created_at,
    user_id::VARCHAR AS user_id, session_id, id::VARCHAR AS id,
    event_type, browser, traffic_source, state
FROM flat_events
UNION ALL
SELECT
    dataset, make_timestamp(ts), user_key, sid::VARCHAR, coalesce(page, event_name),
    event_name, browser, source, state
FROM shop
