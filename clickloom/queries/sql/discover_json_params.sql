WITH keyed AS (
    SELECT
        event_type, user_id, count(*) OVER (PARTITION BY event_type) AS all_events,
        list_distinct(json_keys(if(json_valid(props), props, NULL))) AS keys
    FROM events
)
SELECT
    event_type, param_key, count(*) AS events, count(*) / any_value(all_events) AS share,
    count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(if(len(keys) > 0, keys, [NULL])) AS param_key FROM keyed)
GROUP BY ALL
