WITH day_pairs AS (
    SELECT day, event_name, param_key, count(*) AS events, count(*) FILTER (NOT carried) AS lacking
    FROM expectations WHERE dataset = 'shop_export' GROUP BY ALL
)
SELECT
    day AS event_date,
    count(param_key) AS pairs,
    count(*) FILTER (20 * lacking <= events) AS healthy_pairs,
    healthy_pairs / nullif(pairs, 0) AS health_score,
    coalesce(sum(lacking), 0)::BIGINT AS missing_params
FROM (SELECT DISTINCT day FROM shop) LEFT JOIN day_pairs USING (day) GROUP BY day
