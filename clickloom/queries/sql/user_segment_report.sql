WITH people AS (
    SELECT
        any_value(source ORDER BY ts NULLS LAST, source) AS source,
        any_value(device_kind ORDER BY ts NULLS LAST, device_kind) AS device_kind,
        any_value(country ORDER BY ts NULLS LAST, country) AS country,
        list_distinct(list(stage)) AS stages,
        min(ts) FILTER (event_role = 'trial') AS trial,
        list(ts) FILTER (event_role = 'subscribe') AS payments
    FROM saas LEFT JOIN event_roles USING (event_name)
    WHERE user_key IS NOT NULL GROUP BY user_key
),
segmented AS (
    SELECT stages,
        make_timestamp(list_min(list_filter(payments, lambda paid: paid >= trial)))::DATE
            - make_timestamp(trial)::DATE AS paid_days,
        unnest(['all', 'source', 'device', 'country']) AS dimension,
        unnest([NULL, source, device_kind, country]) AS segment
    FROM people
),
funnels AS (
    SELECT dimension, segment, stage, count(*) AS users,
        count(*) FILTER (stage IN stages) AS reached, reached / users AS share,
        reached / nullif(lag(reached) OVER (PARTITION BY dimension, segment ORDER BY stage), 0)
            AS step_ratio,
        median(paid_days) AS median_paid_days
    FROM segmented, (SELECT DISTINCT unnest(stages) AS stage FROM people)
    GROUP BY dimension, segment, stage
)
SELECT * EXCLUDE (median_paid_days), step_ratio IS NOT NULL AND row_number() OVER (
    PARTITION BY dimension, segment ORDER BY step_ratio NULLS LAST, stage) = 1 AS biggest_leak,
    median_paid_days
FROM funnels
