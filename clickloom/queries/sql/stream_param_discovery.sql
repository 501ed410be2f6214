SELECT
    event_name, param_key, count(*) AS events, min(day) AS first_date, max(day) AS last_date,
    (event_name, param_key) IN (SELECT (event_name, param_key) FROM expected_params) AS is_expected
FROM (
    SELECT
        day, event_name,
        unnest(list_distinct(list_transform(event_params, lambda p: p.key))) AS param_key
    FROM shop WHERE event_name IS NOT NULL
)
GROUP BY event_name, param_key
