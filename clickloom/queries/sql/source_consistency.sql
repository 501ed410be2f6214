SELECT
    sources[1] AS first_source, sources[-1] AS last_source,
    count(*) AS sessions,
    count(*) FILTER (list_unique(sources) > 1) AS mixed_sessions,
    count(*) FILTER (bought) AS purchase_sessions
FROM (
    SELECT
        list(source ORDER BY ts, source) FILTER (source IS NOT NULL AND ts IS NOT NULL) AS sources,
        bool_or(event_name = 'purchase') AS bought
    FROM shop WHERE session IS NOT NULL GROUP BY session
)
GROUP BY ALL
