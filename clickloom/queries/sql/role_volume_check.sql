WITH pairs AS (
    FROM (SELECT unnest(['shop_export', 'flat_events']) AS dataset), (VALUES
        ('list view', 'item select'), ('product view', 'cart add'),
        ('cart add', 'checkout begin'), ('checkout begin', 'purchase')
    ) AS roles(upstream_role, downstream_role)
)
SELECT
    dataset, upstream_role, downstream_role,
    coalesce(sum(events) FILTER (event_role = upstream_role), 0)::BIGINT AS upstream_events,
    coalesce(sum(events) FILTER (event_role = downstream_role), 0)::BIGINT AS downstream_events,
    upstream_events / nullif(downstream_events, 0) AS ratio,
    CASE WHEN ratio IS NULL THEN 'NOT_APPLICABLE' WHEN ratio < 0.1 THEN 'FAIL' ELSE 'PASS' END
        AS verdict
FROM pairs LEFT JOIN inventory USING (dataset) LEFT JOIN event_roles USING (event_name)
GROUP BY dataset, upstream_role, downstream_role
