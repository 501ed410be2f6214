WITH shaped AS (
    SELECT
        cookie, string_agg(event_name, ' > ' ORDER BY ts, event_name) AS shape, count(*) AS length
    FROM (
        SELECT DISTINCT cookie, sid, ts, event_name FROM shop
        WHERE session IS NOT NULL AND ts IS NOT NULL AND event_name IS NOT NULL
    )
    GROUP BY cookie, sid
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, length, shape)::INT AS place,
    shape, length, count(*) AS sessions, count(DISTINCT cookie) AS cookies,
    count(*) / (SELECT count(*) FROM shaped) AS share
FROM shaped GROUP BY shape, length HAVING sessions >= 2 QUALIFY place <= 20
