SELECT
    start_date, segment,
    count(*) AS sessions,
    count(*) FILTER ('product' IN names) AS product_sessions,
    count(*) FILTER ('cart' IN names) AS cart_sessions,
    count(*) FILTER ('purchase' IN names) AS purchase_sessions
FROM (
    SELECT
        make_timestamp(epoch_us(min(created_at)))::DATE AS start_date,
        any_value(traffic_source ORDER BY created_at, traffic_source) AS segment,
        list_distinct(list(event_type)) AS names
    FROM flat_events WHERE created_at IS NOT NULL GROUP BY session_id
)
GROUP BY ALL
