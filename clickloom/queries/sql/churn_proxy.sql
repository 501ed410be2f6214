WITH product AS (FROM role_rows WHERE dataset = 'saas_export'),
subscriptions AS (
    SELECT DISTINCT ON (user_key) user_key, ts AS since, plan
    FROM product WHERE event_role = 'subscribe' ORDER BY user_key, ts, plan NULLS LAST
),
cancellations AS (
    SELECT DISTINCT ON (user_key) user_key, ts AS cancelled, nullif(reason, '') AS why
    FROM product JOIN subscriptions USING (user_key)
    WHERE event_role = 'cancel' AND ts >= since ORDER BY user_key, ts, reason NULLS LAST
)
SELECT
    plan, count(*) AS subscribers, count(cancelled) AS churned,
    if(EXISTS (FROM product WHERE event_role = 'cancel'), count(cancelled) / count(*), NULL)
        AS churn_rate,
    any_value(why ORDER BY uses DESC, why) AS top_reason
FROM (
    SELECT *, count(why) OVER (PARTITION BY plan, why) AS uses
    FROM subscriptions LEFT JOIN cancellations USING (user_key)
)
GROUP BY plan
