WITH recent AS (
    SELECT
        source, ('purchase' IN names)::INT AS bought,
        ((SELECT max(day) FROM shop) - first_day) // 30 AS ago
    FROM shop_sessions WHERE ago <= 1
),
figures AS (
    SELECT
        source, grouping(source) = 1 AS is_total,
        count(*) FILTER (ago = 0) AS n1, count(*) FILTER (ago = 1) AS n0,
        avg(bought) FILTER (ago = 0) AS r1, avg(bought) FILTER (ago = 1) AS r0
    FROM recent GROUP BY ROLLUP (source)
)
SELECT
    s.source, s.n1 AS sessions, s.n0 AS previous_sessions, s.r1 AS rate, s.r0 AS previous_rate,
    100 * (s.n1 / nullif(t.n1, 0) - s.n0 / nullif(t.n0, 0))
        * (list_avg([s.r1, s.r0]) - (t.r1 + t.r0) / 2) AS mix_pp,
    50 * (s.n1 / nullif(t.n1, 0) + s.n0 / nullif(t.n0, 0)) * coalesce(s.r1 - s.r0, 0) AS rate_pp
FROM figures AS s, figures AS t WHERE t.is_total AND NOT s.is_total
