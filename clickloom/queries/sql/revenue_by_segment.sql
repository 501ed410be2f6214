WITH orders AS (
    SELECT
        max(list_filter(
            [amount.int_value::DOUBLE, amount.float_value, amount.double_value, usd],
            lambda x: isfinite(x)
        )[1]) AS paid,
        any_value(source ORDER BY ts NULLS LAST, source) AS source,
        any_value(device_kind ORDER BY ts NULLS LAST, device_kind) AS device
    FROM shop WHERE event_name = 'purchase'
    GROUP BY if(transaction_id NOT IN ('', '(not set)'), [transaction_id], [cookie, ts::VARCHAR])
)
SELECT
    source, device, count(*) AS orders, count(paid) AS valued_orders,
    coalesce(sum(paid), 0) AS revenue, avg(paid) AS mean_order_value
FROM orders GROUP BY ALL
