WITH periods AS (FROM (VALUES ('week', 7), ('month', 30)) AS t(period, length)),
figures AS (
    SELECT
        period,
        coalesce(((SELECT max(day) FROM shop) - day) // length, 0) AS ago,
        count(DISTINCT user_key)::DOUBLE AS active_users,
        count(DISTINCT user_key) FILTER (event_name = 'purchase') AS purchasers,
        count(DISTINCT (user_key, day)) FILTER (user_key IS NOT NULL) / length AS mean_dau,
        mean_dau / nullif(active_users, 0) AS stickiness,
        count(DISTINCT session) AS sessions,
        count(DISTINCT session) FILTER (engaged) / nullif(sessions, 0) AS engagement_rate,
        count(DISTINCT session) FILTER (event_name = 'purchase') / nullif(sessions, 0)
            AS purchase_rate,
        count(*) FILTER (event_name = 'first_visit') AS new_sessions,
        count(*) FILTER (event_name = 'session_start') - new_sessions AS returning_sessions
    FROM periods LEFT JOIN shop ON true GROUP BY period, length, ago
)
SELECT
    period, metric,
    max(figure) FILTER (ago = 0) AS value,
    max(figure) FILTER (ago = 1) AS previous,
    100 * (value - previous)
        / if(metric IN ('stickiness', 'engagement_rate', 'purchase_rate'), 1, nullif(previous, 0))
        AS delta
FROM figures UNPIVOT INCLUDE NULLS (figure FOR metric IN (
    active_users, purchasers, mean_dau, stickiness, sessions,
    engagement_rate, purchase_rate, new_sessions, returning_sessions
))
GROUP BY period, metric
