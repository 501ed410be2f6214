SELECT
    event_name,
    count(*) AS events,
    count(*) - count(session) AS no_session,
    count(session) FILTER (visits = 0) AS no_start,
    (no_session + no_start) / events AS orphan_share
FROM (
    SELECT *, count(*) FILTER (event_role = 'visit') OVER (PARTITION BY session) AS visits
    FROM shop LEFT JOIN event_roles USING (event_name)
)
GROUP BY event_name
