WITH kinds AS (
    SELECT source, ('purchase' IN names)::INT AS bought, CASE
        WHEN source IS NULL THEN 'missing'
        WHEN source IN ('(data deleted)', '(not set)', '<Other>') THEN 'filler'
        WHEN source IN (FROM artifact_sources) THEN 'self_referral'
        ELSE 'real'
    END AS kind
    FROM shop_sessions
)
SELECT
    source, kind, count(*) AS sessions, avg(bought) AS purchase_rate,
    avg(bought) / nullif((SELECT avg(bought) FROM kinds WHERE kind = 'real'), 0) AS inflation
FROM kinds GROUP BY source, kind
