SELECT
    dataset, event_name, coalesce(event_class, 'unmapped') AS event_class, events,
    events / sum(events) OVER (PARTITION BY dataset) AS share,
    1000 * events < sum(events) OVER (PARTITION BY dataset) AS near_dead
FROM inventory LEFT JOIN event_roles USING (event_name)
