SELECT
    event_name, page, count(*) AS events,
    count(*) / sum(count(*)) OVER (PARTITION BY event_name) AS share
FROM shop GROUP BY event_name, page
