WITH counts AS (
    SELECT
        dimension, segment,
        count(*) AS n,
        count(*) FILTER ('purchase' IN names) AS k,
        sum(n) OVER (PARTITION BY dimension) - n AS other_n,
        sum(k) OVER (PARTITION BY dimension) - k AS other_k,
        count(*) OVER (PARTITION BY dimension) AS tests
    FROM shop_segments WHERE dimension <> 'all' GROUP BY dimension, segment
),
rates AS (
    SELECT *, k / n AS p, (k + other_k) / (n + other_n) AS pooled, 1.959963984540054::DOUBLE AS z
    FROM counts
)
SELECT
    dimension, segment, n AS sessions, p AS rate,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS low,
    (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS high,
    (p - other_k / nullif(other_n, 0))
        / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / nullif(other_n, 0))), 0) AS z_score,
    CASE
        WHEN pooled * (1 - pooled) * n * other_n / (n + other_n) < 5 THEN 'too_small'
        WHEN exp(-z_score * z_score / 2) * tests >= 0.05 THEN 'in_line'
        ELSE if(z_score > 0, 'above', 'below')
    END AS verdict
FROM rates
