WITH typed AS (
    SELECT if('first_visit' IN names, 'new', 'returning') AS visitor_type, user_key, event_name
    FROM shop JOIN shop_sessions USING (cookie, sid)
),
rates AS (
    SELECT
        visitor_type,
        count(DISTINCT user_key) AS users,
        count(DISTINCT user_key) FILTER (event_name = 'purchase') AS converters,
        converters / nullif(users, 0) AS conv_rate
    FROM (SELECT unnest(['new', 'returning']) AS visitor_type) LEFT JOIN typed USING (visitor_type)
    GROUP BY visitor_type
)
SELECT *, conv_rate / nullif((SELECT conv_rate FROM rates WHERE visitor_type = 'new'), 0) AS lift
FROM rates
