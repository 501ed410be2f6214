SELECT
    dimension, segment,
    count(*) AS sessions,
    avg(('view_item' IN names)::INT) AS view_item_rate,
    avg(('add_to_cart' IN names)::INT) AS add_to_cart_rate,
    avg(('begin_checkout' IN names)::INT) AS begin_checkout_rate,
    avg(('add_payment_info' IN names)::INT) AS add_payment_info_rate,
    avg(('purchase' IN names)::INT) AS purchase_rate,
    purchase_rate / nullif(begin_checkout_rate, 0) AS checkout_to_purchase,
    coalesce(dimension = 'source' AND segment IN (FROM artifact_sources), false) AS artifact
FROM shop_segments
GROUP BY dimension, segment
QUALIFY dimension <> 'country'
    OR row_number() OVER (PARTITION BY dimension ORDER BY sessions DESC, segment NULLS LAST) <= 12
