SELECT
    day AS event_date,
    count(dataset) AS events,
    count(DISTINCT user_key) AS active_users,
    count(DISTINCT session) AS sessions,
    count(DISTINCT session) FILTER (engaged) AS engaged_sessions,
    engaged_sessions / nullif(sessions, 0) AS engagement_rate
FROM shop_days LEFT JOIN shop USING (day) GROUP BY day
