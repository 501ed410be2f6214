WITH people AS (
    SELECT list_distinct(list(stage)) AS stages
    FROM saas LEFT JOIN event_roles USING (event_name) WHERE user_key IS NOT NULL GROUP BY user_key
),
steps AS (
    SELECT stage, list(stage) OVER (ORDER BY stage) AS so_far
    FROM (SELECT DISTINCT unnest(stages) AS stage FROM people)
)
SELECT
    len(so_far)::INT AS step_no, stage,
    count(*) FILTER (stage IN stages) AS users,
    users / count(*) AS share,
    users / lag(users) OVER (ORDER BY stage) AS step_ratio,
    count(*) FILTER (list_has_all(stages, so_far)) AS with_all_earlier
FROM steps, people GROUP BY stage, so_far
