SELECT
    dimension, segment, sessions,
    round(1e4 * department / nullif(product, 0)) / 100 AS product_to_department_conv_pct,
    round(1e4 * (product - department) / nullif(product, 0)) / 100
        AS product_to_department_drop_pct,
    round(1e4 * cart / nullif(department, 0)) / 100 AS department_to_cart_conv_pct,
    round(1e4 * (department - cart) / nullif(department, 0)) / 100 AS department_to_cart_drop_pct,
    round(1e4 * purchase / nullif(cart, 0)) / 100 AS cart_to_purchase_conv_pct,
    round(1e4 * (cart - purchase) / nullif(cart, 0)) / 100 AS cart_to_purchase_drop_pct,
    round(1e4 * cancel / nullif(purchase, 0)) / 100 AS purchase_to_cancel_conv_pct,
    round(1e4 * (purchase - cancel) / nullif(purchase, 0)) / 100 AS purchase_to_cancel_drop_pct
FROM flat_totals WHERE dimension IN ('traffic_source', 'browser')
