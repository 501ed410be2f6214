SELECT
    s.dimension, s.segment, s.sessions,
    round(1e4 * s.purchase / s.sessions) / 100 AS purchase_pct,
    round(1e4 * s.purchase / nullif(s.cart, 0)) / 100 AS cart_to_purchase_pct,
    round(1e4 * (s.purchase * b.sessions - b.purchase * s.sessions) / (s.sessions * b.sessions))
        / 100 + 0 AS purchase_vs_baseline_pp,
    round(1e4 * (s.purchase * b.cart - b.purchase * s.cart) / nullif(s.cart * b.cart, 0))
        / 100 + 0 AS cart_conv_vs_baseline_pp
FROM flat_totals AS s, flat_totals AS b
WHERE s.dimension IN ('traffic_source', 'browser') AND b.dimension = 'all'
