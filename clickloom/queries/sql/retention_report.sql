WITH firsts AS (
    SELECT
        dataset, user_key,
        min(ts) FILTER (event_role = 'signup') AS signed_up,
        min(ts) FILTER (event_role = 'trial') AS tried,
        min(ts) FILTER (event_role = 'subscribe') AS subscribed
    FROM role_rows GROUP BY ALL
),
outcomes AS (
    SELECT
        dataset, user_key,
        bool_or(if(signed_up IS NULL, NULL,
            event_role = 'activation' AND ts - signed_up BETWEEN 0 AND 168 * 3600e6)) AS activated,
        bool_or(if(tried IS NULL, NULL, event_role = 'subscribe' AND ts >= tried)) AS paid,
        bool_or(if(subscribed IS NULL, NULL, event_role = 'cancel' AND ts >= subscribed)) AS churned
    FROM role_rows JOIN firsts USING (dataset, user_key) GROUP BY ALL
),
tracked AS (
    SELECT dataset, list(DISTINCT event_role) AS roles
    FROM export_rows JOIN event_roles USING (event_name) WHERE ts IS NOT NULL GROUP BY ALL
),
members AS (
    SELECT *, list_transform(
        [0, 7, 14, 21, 28],
        lambda d: if(cohort_week + d > last_day, NULL, (cohort_week + d IN active_weeks)::INT)
    ) AS back
    FROM cohort_users LEFT JOIN outcomes USING (dataset, user_key) LEFT JOIN tracked USING (dataset)
)
SELECT
    dataset, cohort_week, count(*) AS users,
    avg(back[1]) AS week_0, avg(back[2]) AS week_1, avg(back[3]) AS week_2,
    avg(back[4]) AS week_3, avg(back[5]) AS week_4,
    avg(activated::INT) FILTER ('activation' IN roles) AS activation_rate,
    avg(paid::INT) FILTER ('subscribe' IN roles) AS trial_to_paid,
    avg(churned::INT) FILTER ('cancel' IN roles) AS churn_rate
FROM members GROUP BY ALL
