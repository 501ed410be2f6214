WITH exports AS (
    SELECT 'shop_export' AS dataset, * FROM shop_export
    UNION ALL
    SELECT 'saas_export', * FROM saas_export
),
lengths AS (
    SELECT dataset, unnest([3, 2, 7, 8, 4, 5, 10, 9, 11, 12]) AS ordinal, unnest([
        len(event_name), len(event_timestamp::VARCHAR), len(event_params), len(items), len(user_id),
        len(user_pseudo_id), len(traffic_source.source), len(device.category), len(geo.country),
        len(platform)
    ]) AS length
    FROM exports
    UNION ALL
    SELECT 'flat_events', unnest([3, 4, 6, 5, 7]), unnest([
        len(user_id::VARCHAR), len(session_id), len(event_type), len(sequence_number::VARCHAR),
        len(uri)
    ])
    FROM flat_events
),
counts AS (
    SELECT
        dataset, ordinal, count(*) - count(length) AS nulls, count(*) FILTER (length = 0) AS empties
    FROM lengths GROUP BY ALL
),
fields AS (
    SELECT
        dataset, field,
        if(dataset = 'flat_events', flat_type, export_type) AS data_type,
        if(dataset = 'flat_events', flat_ordinal, export_ordinal) AS ordinal
    FROM (SELECT unnest(['shop_export', 'saas_export', 'flat_events']) AS dataset), (VALUES
        ('event_name', 'string', 3, NULL, NULL),
        ('event_timestamp', 'bigint', 2, NULL, NULL),
        ('event_params', 'array', 7, NULL, NULL),
        ('items', 'array', 8, NULL, NULL),
        ('user_id', 'string', 4, 'bigint', 3),
        ('user_pseudo_id', 'string', 5, NULL, NULL),
        ('session_id', NULL, NULL, 'string', 4),
        ('page_location', NULL, NULL, NULL, NULL),
        ('traffic_source.source', 'string', 10, NULL, NULL),
        ('device.category', 'string', 9, NULL, NULL),
        ('geo.country', 'string', 11, NULL, NULL),
        ('platform', 'string', 12, NULL, NULL),
        ('event_type', NULL, NULL, 'string', 6),
        ('sequence_number', NULL, NULL, 'bigint', 5),
        ('uri', NULL, NULL, 'string', 7)
    ) AS known(field, export_type, export_ordinal, flat_type, flat_ordinal)
)
SELECT
    dataset, field, data_type IS NOT NULL AS present, data_type, ordinal,
    (SELECT coalesce(sum(events), 0)::BIGINT FROM inventory WHERE dataset = fields.dataset)
        AS events,
    if(present, coalesce(nulls, 0), NULL) AS null_rows,
    if(present, coalesce(empties, 0), NULL) AS empty_rows
FROM fields LEFT JOIN counts USING (dataset, ordinal)
