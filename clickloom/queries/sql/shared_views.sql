-- Views that the statements in this folder share. They are put in front of each statement.
WITH all_export_rows AS NOT MATERIALIZED (
    SELECT
        dataset,
        strptime(event_date, '%Y%m%d')::DATE AS day,
        event_timestamp AS ts,
        event_name,
        user_id AS login,
        user_pseudo_id AS cookie,
        coalesce(user_id, user_pseudo_id) AS user_key,
        user_first_touch_timestamp AS first_touch,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
        list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page,
        list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value AS engagement,
        coalesce(engagement['string_value'] = '1' OR engagement['int_value'] = 1, false) AS engaged,
        list_filter(event_params, lambda p: p.key = 'value')[1].value AS amount,
        list_filter(event_params, lambda p: p.key = 'plan')[1].value.string_value AS plan,
        list_filter(event_params, lambda p: p.key = 'reason')[1].value.string_value AS reason,
        if(user_pseudo_id IS NULL OR sid IS NULL, NULL, {'c': user_pseudo_id, 's': sid}) AS session,
        traffic_source.source AS source,
        device.category AS device_kind,
        device.web_info.browser AS browser,
        geo.country AS country,
        geo.state AS state,
        ecommerce.transaction_id AS transaction_id,
        if(isfinite(event_value_in_usd), event_value_in_usd, NULL) AS usd,
        event_params,
        items
    FROM (
        SELECT 'shop_export' AS dataset, * FROM shop_export
        UNION ALL
        SELECT 'saas_export', * FROM saas_export
        UNION ALL
        SELECT 'outlet_export', * FROM outlet_export
    )
),
export_rows AS NOT MATERIALIZED (FROM all_export_rows WHERE dataset <> 'outlet_export'),
shop AS NOT MATERIALIZED (FROM export_rows WHERE dataset = 'shop_export'),
saas AS NOT MATERIALIZED (FROM export_rows WHERE dataset = 'saas_export'),
spans AS (
    SELECT dataset, min(day) AS first_day, max(day) AS last_day FROM export_rows GROUP BY ALL
),
shop_days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM spans WHERE dataset = 'shop_export'
),
export_sessions AS (
    SELECT
        dataset, cookie, sid,
        count(*) AS events,
        min(day) AS first_day,
        min(ts) AS first_ts,
        max(ts) AS last_ts,
        any_value(source ORDER BY ts NULLS LAST, source) AS source,
        any_value(device_kind ORDER BY ts NULLS LAST, device_kind) AS device_kind,
        any_value(country ORDER BY ts NULLS LAST, country) AS country,
        any_value(page ORDER BY ts NULLS LAST, page) AS landing_page,
        bool_or(engaged) AS engaged,
        list_distinct(list(event_name)) AS names
    FROM export_rows WHERE session IS NOT NULL GROUP BY dataset, cookie, sid
),
shop_sessions AS (FROM export_sessions WHERE dataset = 'shop_export'),
shop_segments AS (
    SELECT
        names,
        unnest(['all', 'device', 'source', 'country', 'visitor']) AS dimension,
        unnest([NULL, device_kind, source, country, if('first_visit' IN names, 'new', 'returning')])
            AS segment
    FROM shop_sessions
),
artifact_sources AS (
    SELECT DISTINCT source FROM shop
    WHERE source IN ('(data deleted)', '(not set)', '<Other>', 'quillmart.example')
        OR ends_with(source, '.quillmart.example')
),
flat_window AS NOT MATERIALIZED (
    FROM flat_events
    WHERE make_timestamp(epoch_us(created_at))::DATE BETWEEN DATE '2026-02-17' AND DATE '2026-08-16'
),
flat_sessions AS (
    SELECT
        any_value(traffic_source ORDER BY created_at, traffic_source) AS source,
        any_value(browser ORDER BY created_at, browser) AS browser,
        any_value(state ORDER BY created_at, state) AS state,
        list_distinct(list(event_type)) AS names
    FROM flat_window GROUP BY session_id
),
flat_segments AS (
    SELECT
        names,
        unnest(['all', 'traffic_source', 'browser', 'state']) AS dimension,
        unnest([NULL, source, browser, state]) AS segment
    FROM flat_sessions
),
flat_totals AS (
    SELECT
        dimension, segment,
        count(*) AS sessions,
        count(*) FILTER ('product' IN names) AS product,
        count(*) FILTER ('department' IN names) AS department,
        count(*) FILTER ('cart' IN names) AS cart,
        count(*) FILTER ('purchase' IN names) AS purchase,
        count(*) FILTER ('cancel' IN names) AS cancel
    FROM flat_segments GROUP BY ALL
),
inventory AS (
    SELECT dataset, event_name, count(*) AS events FROM export_rows GROUP BY ALL
    UNION ALL
    SELECT 'flat_events', event_type, count(*) FROM flat_events GROUP BY event_type
),
shop_inventory AS (FROM inventory WHERE dataset = 'shop_export'),
shop_stage_funnel AS (
    SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) AS step_ratio
    FROM (
        SELECT
            row_number() OVER (ORDER BY stage, event_name)::INT AS step_no,
            event_name, event_role, stage,
            (SELECT count(*) FROM shop_sessions WHERE event_name IN names) AS sessions
        FROM event_roles SEMI JOIN shop_inventory USING (event_name)
        WHERE stage IS NOT NULL
    )
),
expectations AS NOT MATERIALIZED (
    SELECT
        dataset, day, event_name, param_key,
        coalesce(if(
            param_key = 'items',
            len(items),
            len(list_filter(event_params, lambda p: p.key = param_key))
        ), 0) > 0 AS carried
    FROM export_rows JOIN (SELECT DISTINCT * FROM expected_params) USING (event_name)
),
pair_coverage AS (
    SELECT
        dataset, event_name, param_key,
        count(*) AS events,
        count(*) FILTER (carried) AS carrying,
        100 * carrying < 95 * events AS defect
    FROM expectations GROUP BY dataset, event_name, param_key
),
cohort_users AS (
    FROM (
        SELECT
            dataset, user_key,
            coalesce(make_timestamp(min(first_touch))::DATE, min(day)) AS cohort_date,
            date_trunc('week', cohort_date)::DATE AS cohort_week,
            count(first_touch) > 0 AS from_first_touch,
            any_value(source ORDER BY ts NULLS LAST, source) AS source,
            list(DISTINCT day) AS active_days,
            list(DISTINCT date_trunc('week', day)::DATE) AS active_weeks
        FROM export_rows WHERE user_key IS NOT NULL GROUP BY dataset, user_key
    )
    JOIN spans USING (dataset)
    WHERE cohort_date BETWEEN first_day AND last_day
),
role_rows AS (
    SELECT dataset, user_key, ts, event_role, plan, reason
    FROM export_rows JOIN event_roles USING (event_name)
    WHERE user_key IS NOT NULL AND ts IS NOT NULL
),
saas_people AS (
    WITH RECURSIVE seen AS (
        SELECT DISTINCT 'login:' || nullif(login, '') AS a, 'cookie:' || nullif(cookie, '') AS b
        FROM saas
    ),
    links AS (FROM seen UNION SELECT b, a FROM seen),
    reach AS (
        SELECT DISTINCT a AS origin, a AS node FROM seen WHERE a IS NOT NULL
        UNION
        SELECT origin, b FROM reach JOIN links ON a = node WHERE b IS NOT NULL
    )
    SELECT
        split_part(node, ':', 1) AS kind, node[len(kind) + 2:] AS identity,
        coalesce(min(origin), node) AS person_key
    FROM (SELECT DISTINCT a AS node FROM links WHERE a IS NOT NULL) LEFT JOIN reach USING (node)
    GROUP BY node
),
logged_values AS (
    SELECT run_id, dataset, run_date, metric, if(isfinite(number), number, NULL) AS value
    FROM (
        SELECT *, try_cast(json_extract_string(object, '$."' || metric || '"') AS DOUBLE) AS number
        FROM (
            SELECT *, unnest(json_keys(object)) AS metric
            FROM (SELECT *, if(json_valid(baseline), baseline, NULL) AS object FROM run_log)
        )
    )
),
delivered_lines AS (
    SELECT
        line_id, delivered_at, e.*,
        list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
        try_cast(e.event_timestamp AS BIGINT) AS ts,
        try_strptime(e.event_date, '%Y%m%d')::DATE AS day,
        CASE
            WHEN json_type(object) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN day IS NULL OR NOT regexp_full_match(e.event_date, '[0-9]{8}') THEN 'bad_date'
            WHEN ts IS NULL OR NOT regexp_full_match(e.event_timestamp, '-?[0-9]+')
                THEN 'bad_timestamp'
            ELSE 'loaded'
        END AS status
    FROM (
        SELECT *, from_json(object, '{
            "event_date": "VARCHAR", "event_timestamp": "VARCHAR", "event_name": "VARCHAR",
            "user_pseudo_id": "VARCHAR", "event_value_in_usd": "DOUBLE", "items": ["JSON"],
            "event_params": [{"key": "VARCHAR", "value": {"int_value": "BIGINT"}}],
            "device": {"web_info": {"browser": "VARCHAR"}}, "geo": {"country": "VARCHAR"}
        }') AS e
        FROM (SELECT *, if(json_valid(payload), payload, NULL) AS object FROM export_lines)
    )
)
