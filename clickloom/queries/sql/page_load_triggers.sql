WITH placed AS (FROM shop WHERE session IS NOT NULL AND page IS NOT NULL AND ts IS NOT NULL),
delays AS (
    SELECT fired.event_name, fired.ts - loaded.ts AS delay
    FROM placed AS fired
    ASOF LEFT JOIN (FROM placed WHERE event_name = 'page_view') AS loaded
        ON fired.cookie = loaded.cookie AND fired.sid = loaded.sid AND fired.page = loaded.page
        AND fired.ts >= loaded.ts
)
SELECT
    event_name,
    count(*) AS events,
    count(delay) AS matched,
    count(*) FILTER (delay <= 1e6) AS on_load,
    on_load / nullif(count(delay), 0) AS on_load_share,
    median(delay) / 1e6 AS median_delay_seconds
FROM delays JOIN event_roles USING (event_name) WHERE stage IS NOT NULL GROUP BY event_name
