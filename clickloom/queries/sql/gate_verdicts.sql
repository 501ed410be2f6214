WITH outcomes AS (
    SELECT
        dataset,
        unnest(['duplicates', 'null_cookie', 'null_session', 'zero_params', 'login_id'])
            AS check_name,
        unnest([
            copy > 1, cookie IS NULL, sid IS NULL, coalesce(len(event_params), 0) = 0,
            coalesce(login, '') = ''
        ]) AS fails
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, cookie, ts, event_name, sid) AS copy
        FROM export_rows
    )
    UNION ALL
    SELECT
        dataset,
        unnest(['single_event_sessions', 'long_sessions']),
        unnest([events = 1, events > 100])
    FROM export_sessions
),
checks AS (
    FROM (SELECT unnest(['shop_export', 'saas_export']) AS dataset), (VALUES
        ('duplicates', 1), ('null_cookie', 1), ('null_session', 1), ('zero_params', 1),
        ('login_id', 1), ('single_event_sessions', 10), ('long_sessions', 5)
    ) AS limits(check_name, limit_pct)
)
SELECT
    dataset, check_name, count(*) FILTER (fails) AS failing, count(fails) AS total,
    CASE
        WHEN 100 * failing <= limit_pct * total THEN 'PASS'
        WHEN check_name = 'login_id' AND dataset = 'shop_export' THEN 'NOTE'
        ELSE 'FAIL'
    END AS verdict
FROM checks LEFT JOIN outcomes USING (dataset, check_name)
GROUP BY dataset, check_name, limit_pct
