WITH totals AS (
    SELECT
        count(*) AS sessions,
        count(*) FILTER ('product' IN names) AS product,
        count(*) FILTER ('cart' IN names) AS cart,
        count(*) FILTER ('purchase' IN names) AS purchase,
        count(*) FILTER ('cancel' IN names) AS cancel
    FROM flat_sessions
)
SELECT * REPLACE (make_timestamp(epoch_us(run_date)) AS run_date) FROM logged_values
UNION ALL
SELECT
    (SELECT coalesce(max(run_id), 0) + 1 FROM run_log), 'flat_events', TIMESTAMP '2026-08-24',
    metric, part / nullif(whole, 0)
FROM totals, LATERAL (VALUES
    ('sessions', sessions, 1),
    ('product_view_rate', product, sessions),
    ('cart_rate', cart, sessions),
    ('purchase_rate', purchase, sessions),
    ('cancel_rate', cancel, sessions),
    ('cart_to_purchase_rate', purchase, cart),
    ('product_to_purchase_rate', purchase, product)
) AS metrics(metric, part, whole)
