WITH product AS (FROM role_rows WHERE dataset = 'saas_export'),
trials AS (
    SELECT DISTINCT ON (user_key) plan, ts, (
        SELECT min(ts) FROM product
        WHERE user_key = trial.user_key AND event_role = 'subscribe' AND ts >= trial.ts
    ) AS paid
    FROM product AS trial WHERE event_role = 'trial' ORDER BY user_key, ts, plan NULLS LAST
)
SELECT
    plan, count(*) AS trial_users, count(paid) AS paid_users, count(paid) / count(*) AS paid_rate,
    median(make_timestamp(paid)::DATE - make_timestamp(ts)::DATE) AS median_days
FROM trials GROUP BY ALL
