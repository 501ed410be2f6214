SELECT
    line_id, status, day AS event_date, ts AS event_timestamp, event_name, user_pseudo_id,
    sid AS session_id, device.web_info.browser AS browser,
    coalesce(len(event_params), 0)::INT AS param_count,
    coalesce(len(items), 0)::INT AS item_count,
    event_value_in_usd
FROM delivered_lines WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, status FROM delivered_lines WHERE status <> 'loaded'
