WITH kinds AS (SELECT DISTINCT event_type FROM flat_window)
SELECT
    dimension, segment, a.event_type AS from_event, b.event_type AS to_event,
    count(*) FILTER (a.event_type IN names) AS from_sessions,
    count(*) FILTER (b.event_type IN names) AS to_sessions,
    count(*) FILTER (a.event_type IN names AND b.event_type IN names) AS both_sessions,
    to_sessions / nullif(from_sessions, 0) AS ratio
FROM flat_segments, kinds AS a, kinds AS b
WHERE dimension IN ('all', 'traffic_source') AND a.event_type <> b.event_type
GROUP BY dimension, segment, from_event, to_event
