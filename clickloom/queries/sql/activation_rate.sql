WITH timed AS (
    SELECT *, min(ts) FILTER (event_role = 'signup') OVER (PARTITION BY dataset, user_key) AS joined
    FROM role_rows
)
SELECT
    dataset,
    count(DISTINCT event_role) FILTER (event_role IN ('signup', 'activation')) = 2 AS applicable,
    count(DISTINCT user_key) FILTER (event_role = 'signup') AS signed_up,
    count(DISTINCT user_key)
        FILTER (event_role = 'activation' AND ts - joined BETWEEN 0 AND 168 * 3600e6) AS activated,
    if(applicable, activated / signed_up, NULL) AS activation_rate
FROM (SELECT unnest(['shop_export', 'saas_export']) AS dataset) LEFT JOIN timed USING (dataset)
GROUP BY dataset
