WITH moments AS (
    FROM all_export_rows WHERE session IS NOT NULL AND ts IS NOT NULL AND event_name IS NOT NULL
),
found AS (
    SELECT dataset, 'value_slots' AS quirk, count(*) - greatest(
        count(amount.int_value), count(amount.float_value), count(amount.double_value)
    ) AS affected, count(*) AS total
    FROM all_export_rows
    WHERE coalesce(amount.int_value, amount.float_value, amount.double_value) IS NOT NULL
    GROUP BY dataset
    UNION ALL
    SELECT dataset, 'hollow_params', count(*) FILTER (
        coalesce(p.value.string_value, '') = ''
        AND coalesce(p.value.int_value, p.value.float_value, p.value.double_value) IS NULL
    ), count(*)
    FROM (SELECT dataset, unnest(event_params) AS p FROM all_export_rows)
    WHERE p.key IS NOT NULL GROUP BY dataset
    UNION ALL
    SELECT dataset, 'placeholder_ids', sum(n) FILTER (ids = 1 AND n > 1), sum(n)
    FROM (
        SELECT dataset, count(transaction_id) AS n, count(DISTINCT transaction_id) AS ids
        FROM all_export_rows GROUP BY dataset, event_name
    ) GROUP BY dataset
    UNION ALL
    SELECT dataset, 'inflated_items', count(*) FILTER (len(items) > 10), count(*)
    FROM all_export_rows WHERE len(items) > 0 GROUP BY dataset
    UNION ALL
    SELECT dataset, 'rigid_shapes', max(n), sum(n)
    FROM (
        SELECT dataset, count(*) AS n
        FROM (
            SELECT dataset, list(event_name ORDER BY ts, event_name) AS shape
            FROM (SELECT DISTINCT dataset, session, ts, event_name FROM moments)
            GROUP BY dataset, session
        ) GROUP BY dataset, shape
    ) GROUP BY dataset
    UNION ALL
    SELECT dataset, 'page_load', count(*) FILTER (follows), count(*)
    FROM (
        SELECT dataset, EXISTS (
            FROM moments AS views
            WHERE views.dataset = steps.dataset AND views.session = steps.session
                AND views.event_name = 'page_view'
                AND steps.ts::HUGEINT - views.ts BETWEEN 0 AND 1000000
        ) AS follows
        FROM moments AS steps JOIN event_roles USING (event_name) WHERE stage > 1
    ) GROUP BY dataset
)
SELECT dataset, quirk, coalesce(affected, 0)::BIGINT AS affected, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT dataset, unnest([
        'value_slots', 'hollow_params', 'placeholder_ids', 'inflated_items', 'rigid_shapes', 'page_load'
    ]) AS quirk
    FROM (SELECT unnest(['shop_export', 'saas_export', 'outlet_export']) AS dataset)
) LEFT JOIN found USING (dataset, quirk)
