WITH rates AS (
    SELECT
        dimension, segment, count(*) AS sessions,
        100 * count(*) FILTER ('purchase' IN names) / count(*) AS pct
    FROM shop_segments GROUP BY ALL
)
SELECT
    dimension,
    count(*) AS segments,
    first(segment ORDER BY pct DESC, sessions DESC, segment) AS best_segment,
    max(pct) AS best_pct,
    first(segment ORDER BY pct, sessions DESC, segment) AS worst_segment,
    min(pct) AS worst_pct,
    max(abs(pct - baseline)) AS max_deviation_pp,
    round(max_deviation_pp, 12) < 2 AS is_flat
FROM rates, (SELECT pct AS baseline FROM rates WHERE dimension = 'all')
WHERE segment IS NOT NULL AND sessions >= 100
    AND NOT (dimension = 'source' AND segment IN (FROM artifact_sources))
GROUP BY dimension
