WITH labelled AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        unnest(['page', 'event']) AS kind, unnest([page, event_name]) AS label
    FROM shop
),
counts AS (
    SELECT
        month_start, kind, label, count(*) AS events,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start, kind) AS share
    FROM labelled GROUP BY month_start, kind, label
)
SELECT
    month_start, kind,
    row_number() OVER (PARTITION BY month_start, kind ORDER BY events DESC, label)::INT AS place,
    label, events, share
FROM counts WHERE label IS NOT NULL QUALIFY place <= 10
