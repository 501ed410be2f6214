SELECT
    row_number() OVER (ORDER BY sessions DESC, segment NULLS LAST)::INT AS place,
    segment, sessions,
    product / sessions AS product_rate,
    department / sessions AS department_rate,
    cart / sessions AS cart_rate,
    purchase / sessions AS purchase_rate,
    cancel / sessions AS cancel_rate
FROM flat_totals WHERE dimension = 'state' AND sessions >= 100 QUALIFY place <= 15
