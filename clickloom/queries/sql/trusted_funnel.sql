WITH raw AS (SELECT session, ts, event_name, usd, source FROM shop WHERE session IS NOT NULL),
deduplicated AS (
    SELECT session, ts, event_name, max(usd) AS usd, min(source) AS source FROM raw GROUP BY ALL
),
plausible AS (FROM deduplicated QUALIFY count(*) OVER (PARTITION BY session) <= 100),
attributed AS (
    FROM plausible ANTI JOIN (
        SELECT session FROM plausible GROUP BY session
        HAVING any_value(source ORDER BY ts NULLS LAST, source) IN (FROM artifact_sources)
    ) USING (session)
),
phases AS (
    SELECT 'raw' AS phase, * FROM raw
    UNION ALL SELECT 'deduplicated', * FROM deduplicated
    UNION ALL SELECT 'plausible', * FROM plausible
    UNION ALL SELECT 'attributed', * FROM attributed
)
SELECT
    phase,
    count(session) AS events,
    count(DISTINCT session) AS sessions,
    count(DISTINCT session) FILTER (event_name = 'view_item') AS view_sessions,
    count(DISTINCT session) FILTER (event_name = 'add_to_cart') AS cart_sessions,
    count(DISTINCT session) FILTER (event_name = 'purchase') AS purchase_sessions,
    coalesce(sum(usd) FILTER (event_name = 'purchase'), 0) AS revenue_usd
FROM (SELECT unnest(['raw', 'deduplicated', 'plausible', 'attributed']) AS phase)
LEFT JOIN phases USING (phase)
GROUP BY ALL
