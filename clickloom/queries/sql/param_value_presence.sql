SELECT
    event_name, param_key,
    count(*) AS events,
    count(entry) AS with_key,
    count(*) FILTER (if(
        param_key = 'value',
        coalesce(entry.value.int_value, entry.value.float_value, entry.value.double_value)
            IS NOT NULL,
        entry.value.string_value <> ''
    )) AS with_value,
    with_key - with_value AS gap,
    with_key / events AS key_share,
    with_value / events AS value_share
FROM (
    SELECT *, list_filter(event_params, lambda p: p.key = param_key)[1] AS entry
    FROM shop JOIN (SELECT DISTINCT * FROM expected_params) USING (event_name)
    WHERE param_key <> 'items'
)
GROUP BY event_name, param_key
