WITH slots AS (
    SELECT event_name, list_transform(
        [amount.int_value::DOUBLE, amount.float_value, amount.double_value, usd],
        lambda x: if(isfinite(x), x, NULL)
    ) AS slots, list_any_value(slots) AS combined
    FROM shop
),
readings AS (
    SELECT
        event_name, combined,
        unnest(['int', 'float', 'double', 'usd', 'combined']) AS reading,
        unnest(list_append(slots, combined)) AS value
    FROM slots
)
SELECT
    event_name, reading,
    count(value) AS filled,
    count(value) / count(*) AS coverage,
    coalesce(sum(value), 0) AS total,
    total / nullif(sum(combined), 0) AS captured
FROM readings GROUP BY event_name, reading HAVING count(combined) > 0
