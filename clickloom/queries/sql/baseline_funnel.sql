SELECT
    count(*) AS total_sessions,
    avg(('product' IN names)::INT) AS product_rate,
    avg(('department' IN names)::INT) AS department_rate,
    avg(('cart' IN names)::INT) AS cart_rate,
    avg(('purchase' IN names)::INT) AS purchase_rate,
    avg(('cancel' IN names)::INT) AS cancel_rate
FROM flat_sessions
