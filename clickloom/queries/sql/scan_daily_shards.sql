SELECT
    day AS event_date,
    count(*) AS events,
    count(*) FILTER (make_timestamp(ts)::DATE < day) AS late_events,
    make_timestamp(min(ts)) AS first_at,
    make_timestamp(max(ts)) AS last_at,
    coalesce(sum(len(event_params)), 0)::BIGINT AS param_entries,
    coalesce(sum(len(items)), 0)::BIGINT AS item_entries
FROM shop WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY ALL
