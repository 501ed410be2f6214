WITH keyed AS (
    SELECT
        dataset, event_name, event_params, all_events,
        unnest(list_distinct(list_transform(event_params, lambda p: p.key))) AS param_key
    FROM (SELECT *, count(*) OVER (PARTITION BY dataset, event_name) AS all_events FROM export_rows)
),
firsts AS (
    SELECT *, list_filter(event_params, lambda p: p.key = param_key)[1].value AS v FROM keyed
)
SELECT
    dataset, event_name, param_key,
    count(*) AS events,
    count(*) / any_value(all_events) AS share,
    count(v.string_value) AS string_rows,
    count(v.int_value) AS int_rows,
    count(v.float_value) AS float_rows,
    count(v.double_value) AS double_rows,
    count(*) FILTER (
        v.string_value IS NULL AND coalesce(v.int_value, v.float_value, v.double_value) IS NULL
    ) AS valueless_rows
FROM firsts GROUP BY ALL
