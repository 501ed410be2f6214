WITH units AS (SELECT unnest(['week', 'month']) AS unit),
counts AS (
    SELECT
        unit, date_trunc(unit, day)::DATE AS bucket_start,
        count(*) AS events,
        count(*) - count(DISTINCT (cookie, ts, event_name, sid)) AS duplicates,
        count(*) - count(cookie) AS null_cookies,
        count(*) - count(sid) AS null_sessions,
        count(*) FILTER (coalesce(len(event_params), 0) = 0) AS zero_params,
        count(DISTINCT event_name) AS event_names
    FROM shop, units GROUP BY ALL
),
health AS (
    SELECT unit, bucket_start, count(*) AS pairs, count(*) FILTER (healthy) AS healthy
    FROM (
        SELECT
            unit, date_trunc(unit, day)::DATE AS bucket_start, event_name, param_key,
            100 * count(*) FILTER (carried) >= 95 * count(*) AS healthy
        FROM expectations, units WHERE dataset = 'shop_export' GROUP BY ALL
    )
    GROUP BY ALL
),
buckets AS (FROM counts LEFT JOIN health USING (unit, bucket_start)),
compared AS (
    SELECT *, lag(buckets) OVER (PARTITION BY unit ORDER BY bucket_start) AS was FROM buckets
)
SELECT
    unit, bucket_start,
    bucket_start < (SELECT min(day) FROM shop)
        OR if(unit = 'week', bucket_start + 6, last_day(bucket_start)) > (SELECT max(day) FROM shop)
        AS is_partial,
    events, duplicates, null_cookies, null_sessions, zero_params, event_names,
    healthy / pairs AS health_score,
    coalesce(
        20 * (was.healthy * pairs - healthy * was.pairs) > pairs * was.pairs
        OR 100 * greatest(
            duplicates * was.events - was.duplicates * events,
            null_cookies * was.events - was.null_cookies * events,
            null_sessions * was.events - was.null_sessions * events,
            zero_params * was.events - was.zero_params * events
        ) > events * was.events,
        false
    ) AS regressed
FROM compared
