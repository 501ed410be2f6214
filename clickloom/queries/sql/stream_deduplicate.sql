SELECT DISTINCT cookie AS user_pseudo_id, ts AS event_timestamp, event_name, sid AS session_id
FROM shop
