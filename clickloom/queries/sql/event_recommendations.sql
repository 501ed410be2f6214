SELECT 'ADD' AS action, event_name, 'never_seen' AS gap
FROM event_roles ANTI JOIN shop_inventory USING (event_name)
WHERE unblocks IS NOT NULL AND property_type IN ('ecommerce', 'any')
UNION
SELECT 'FIX', event_name, 'param_coverage' FROM pair_coverage
WHERE dataset = 'shop_export' AND defect
UNION
SELECT 'FIX', 'view_item_list', 'low_volume' FROM shop
HAVING 10 * count(*) FILTER (event_name = 'view_item_list')
    < count(*) FILTER (event_name = 'select_item')
UNION
SELECT 'FIX', event_name, 'step_through' FROM shop_stage_funnel
QUALIFY step_ratio > 0.9 AND step_no < max(step_no) OVER ()
UNION
SELECT 'REMOVE', event_name, 'near_dead' FROM shop_inventory JOIN event_roles USING (event_name)
WHERE event_class = 'noise' AND 1000 * events < (SELECT count(*) FROM shop)
