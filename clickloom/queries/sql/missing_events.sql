WITH sent AS (FROM inventory JOIN event_roles USING (event_name))
SELECT
    site.dataset, known.event_name, known.event_role, unblocks,
    EXISTS (FROM sent WHERE dataset = site.dataset AND event_role = known.event_role)
        AS role_covered
FROM (
    VALUES ('shop_export', 'ecommerce'), ('saas_export', 'saas'), ('flat_events', 'ecommerce')
) AS site(dataset, kind)
JOIN event_roles AS known ON property_type IN (kind, 'any') AND unblocks IS NOT NULL
WHERE NOT EXISTS (FROM sent WHERE dataset = site.dataset AND event_name = known.event_name)
