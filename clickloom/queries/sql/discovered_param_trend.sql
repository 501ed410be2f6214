WITH named AS (
    SELECT dataset, event_name, date_trunc('week', day)::DATE AS week_start,
        list_distinct(list_append(
            list_transform(event_params, lambda p: p.key), if(len(items) > 0, 'items', NULL)
        )) AS keys
    FROM all_export_rows WHERE event_name IS NOT NULL
),
pairs AS (
    SELECT dataset, event_name, param_key, min(week_start) AS first_week
    FROM (SELECT *, unnest(keys) AS param_key FROM named) GROUP BY ALL
),
weeks AS (
    SELECT dataset, event_name, param_key, week_start, count(*) AS events,
        count(*) FILTER (param_key IN keys) AS carrying, carrying / events AS coverage
    FROM pairs JOIN named USING (dataset, event_name)
    WHERE week_start >= first_week GROUP BY dataset, event_name, param_key, week_start
),
judged AS (
    SELECT *, CASE
        WHEN coverage >= 0.95 THEN 'healthy'
        WHEN week_start > min(week_start) FILTER (coverage >= 0.95 AND events >= 20)
            OVER (PARTITION BY dataset, event_name, param_key) THEN 'regressed'
        ELSE 'partial'
    END AS status
    FROM weeks
)
SELECT *, count(*) FILTER (status = 'healthy') OVER week
    / nullif(count(*) FILTER (status <> 'partial') OVER week, 0) AS health_score
FROM judged WINDOW week AS (PARTITION BY dataset, week_start)
