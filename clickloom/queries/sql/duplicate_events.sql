SELECT
    cookie AS user_pseudo_id, ts AS event_timestamp, event_name, sid AS session_id,
    count(*) AS copies, count(*) - 1 AS surplus, min(day) AS first_date, max(day) AS last_date
FROM shop GROUP BY ALL HAVING copies > 1
