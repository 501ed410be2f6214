SELECT
    event_name,
    count(*) AS events,
    count(DISTINCT user_key) AS users,
    count(DISTINCT page) AS pages,
    coalesce(event_role, 'unmapped') AS event_role
FROM shop LEFT JOIN event_roles USING (event_name) GROUP BY event_name, event_role
