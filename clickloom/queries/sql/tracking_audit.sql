WITH pairs AS (FROM pair_coverage WHERE dataset = 'shop_export'),
fixes AS (
    SELECT
        event_name, param_key,
        if(carrying = 0, 'tag_manager', 'app_code') AS route, events - carrying AS rows_affected
    FROM pairs WHERE defect
    UNION ALL
    SELECT NULL, 'user_id', 'schema', count(*)
    FROM shop WHERE coalesce(login, '') = '' HAVING count(*) > 0
)
SELECT
    row_number() OVER (
        ORDER BY stage IS NULL, rows_affected DESC, event_name NULLS LAST, param_key
    )::INT AS priority,
    event_name, param_key, route, rows_affected,
    (SELECT avg((NOT defect)::INT) FROM pairs) AS health_score
FROM fixes LEFT JOIN event_roles USING (event_name)
