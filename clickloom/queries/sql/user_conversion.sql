SELECT
    traffic_source AS segment,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS converters,
    converters / nullif(users, 0) AS conv_rate
FROM flat_window GROUP BY traffic_source
