SELECT
    cookie AS user_pseudo_id, sid AS session_id, events,
    make_timestamp(first_ts) AS started_at, make_timestamp(last_ts) AS ended_at,
    source, device_kind AS device, country, landing_page,
    'first_visit' IN names AS is_new, engaged,
    ('view_item' IN names)::INT AS s_view_item,
    ('add_to_cart' IN names)::INT AS s_add_to_cart,
    ('begin_checkout' IN names)::INT AS s_begin_checkout,
    ('add_payment_info' IN names)::INT AS s_add_payment_info,
    ('purchase' IN names)::INT AS s_purchase
FROM shop_sessions
