WITH winners AS (
    SELECT
        to_json([user_pseudo_id, ts::VARCHAR, event_name, sid::VARCHAR]) AS event_key,
        day, geo.country AS country,
        if(isfinite(event_value_in_usd), event_value_in_usd, NULL) AS usd
    FROM delivered_lines WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY delivered_at DESC, line_id DESC) = 1
),
earlier AS (
    SELECT to_json([cookie, ts::VARCHAR, event_name, sid::VARCHAR]) AS event_key, day, country, usd
    FROM shop
),
merged AS (
    SELECT *, NULL AS known FROM earlier ANTI JOIN winners USING (event_key)
    UNION ALL
    SELECT *, event_key IN (SELECT event_key FROM earlier) FROM winners
)
SELECT
    day AS event_date, country,
    count(*) AS events,
    count(*) FILTER (NOT known) AS inserted,
    count(*) FILTER (known) AS replaced,
    coalesce(sum(usd), 0) AS usd
FROM merged GROUP BY ALL
