WITH goals AS (
    SELECT dataset, first(event_name ORDER BY stage DESC, event_name) AS goal
    FROM inventory JOIN event_roles USING (event_name) WHERE stage IS NOT NULL GROUP BY ALL
),
row_figures AS (
    SELECT
        dataset,
        count(*) AS events,
        count(*) - count(DISTINCT (cookie, ts, event_name, sid)) AS duplicates,
        count(DISTINCT user_key) FILTER (last_day - day < 30) AS mau
    FROM export_rows JOIN spans USING (dataset) GROUP BY ALL
),
session_figures AS (
    SELECT
        dataset,
        count(*) AS sessions,
        avg(coalesce(goal IN names, false)::INT) AS conversion,
        avg(coalesce(goal IN names, false)::INT) FILTER ('first_visit' NOT IN names)
            AS returning_conversion
    FROM export_sessions LEFT JOIN goals USING (dataset) GROUP BY ALL
),
user_figures AS (
    SELECT dataset, avg((weeks > 1)::INT) AS returned_share
    FROM (
        SELECT dataset, user_key, count(DISTINCT date_trunc('week', day)) AS weeks
        FROM export_rows WHERE user_key IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
),
health AS (SELECT dataset, avg((NOT defect)::INT) AS health_score FROM pair_coverage GROUP BY ALL)
SELECT
    dataset, coalesce(events, 0) AS events, coalesce(duplicates, 0) AS duplicates, health_score,
    goal, coalesce(sessions, 0) AS sessions, conversion, returning_conversion, returned_share,
    coalesce(mau, 0) AS mau
FROM (SELECT unnest(['shop_export', 'saas_export']) AS dataset)
LEFT JOIN row_figures USING (dataset)
LEFT JOIN health USING (dataset)
LEFT JOIN goals USING (dataset)
LEFT JOIN session_figures USING (dataset)
LEFT JOIN user_figures USING (dataset)
