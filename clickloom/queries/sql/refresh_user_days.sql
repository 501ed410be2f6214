SELECT
    user_key, make_timestamp(ts)::DATE AS activity_date,
    count(*) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    make_timestamp(min(ts)) AS first_at,
    make_timestamp(max(ts)) AS last_at
FROM shop WHERE user_key IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
