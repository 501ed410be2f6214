SELECT
    cookie AS user_pseudo_id, sid AS session_id,
    count(*) AS events,
    count(*) FILTER (event_name = 'session_start') AS starts,
    coalesce(max(gap), 0) AS max_gap_micros,
    count(DISTINCT day) AS shards
FROM (
    SELECT *, ts - lag(ts) OVER (PARTITION BY session ORDER BY ts) AS gap
    FROM shop WHERE session IS NOT NULL
)
GROUP BY cookie, sid
HAVING starts <> 1 OR events = 1 OR events > 100 OR max_gap_micros > 30 * 60e6
