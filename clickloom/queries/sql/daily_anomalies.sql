WITH grid AS (
    SELECT event_name, day, count(dataset) AS events
    FROM (FROM shop_days, (SELECT DISTINCT event_name FROM shop WHERE event_name IS NOT NULL))
    LEFT JOIN shop USING (event_name, day) GROUP BY ALL
)
SELECT
    today.event_name, today.day AS event_date, today.events,
    if(count(past.events) = 4, median(past.events), NULL) AS expected,
    CASE
        WHEN expected >= 10 AND today.events > 1.5 * expected THEN 'spike'
        WHEN expected >= 10 AND today.events < 0.5 * expected THEN 'drop'
    END AS anomaly
FROM grid AS today
LEFT JOIN grid AS past
    ON past.event_name = today.event_name AND today.day - past.day IN (7, 14, 21, 28)
GROUP BY today.event_name, today.day, today.events
