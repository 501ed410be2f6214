SELECT
    dataset, hint,
    count(DISTINCT event_role) FILTER (event_roles.property_type = 'ecommerce') AS ecommerce_roles,
    count(DISTINCT event_role) FILTER (event_roles.property_type = 'saas') AS saas_roles,
    ['saas', 'unknown', 'ecommerce'][sign(ecommerce_roles - saas_roles) + 2] AS inferred,
    coalesce(hint, inferred) AS property_type
FROM (
    VALUES
        ('shop_export', NULL), ('saas_export', NULL), ('flat_events', NULL), ('shop_export', 'saas')
) AS cases(dataset, hint)
LEFT JOIN inventory USING (dataset)
LEFT JOIN event_roles USING (event_name)
GROUP BY dataset, hint
