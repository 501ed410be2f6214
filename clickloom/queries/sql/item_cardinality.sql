SELECT
    event_name, count(*) AS events, count(length) AS with_items,
    avg(length) AS mean_items, median(length) AS median_items, max(length)::INT AS max_items
FROM (SELECT event_name, nullif(len(items), 0) AS length FROM shop)
GROUP BY ALL
