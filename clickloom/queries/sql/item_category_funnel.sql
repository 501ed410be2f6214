SELECT
    item.item_category,
    count(DISTINCT session) FILTER (event_name = 'view_item') AS view_sessions,
    count(DISTINCT session) FILTER (event_name = 'add_to_cart') AS cart_sessions,
    count(DISTINCT session) FILTER (event_name = 'purchase') AS purchase_sessions,
    cart_sessions / nullif(view_sessions, 0) AS view_to_cart,
    purchase_sessions / nullif(cart_sessions, 0) AS cart_to_purchase
FROM (
    SELECT session, event_name, unnest(items) AS item FROM shop
    WHERE session IS NOT NULL AND event_name IN ('view_item', 'add_to_cart', 'purchase')
)
GROUP BY item.item_category
