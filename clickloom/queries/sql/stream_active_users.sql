SELECT
    day AS event_date,
    count(DISTINCT user_key) AS active_users,
    count(DISTINCT user_key) FILTER (day = first_seen) AS new_users,
    count(DISTINCT user_key) FILTER (event_name = 'purchase') AS purchasers
FROM (SELECT *, min(day) OVER (PARTITION BY user_key) AS first_seen FROM shop)
WHERE user_key IS NOT NULL GROUP BY ALL
