SELECT
    date_trunc('month', day)::DATE AS month_start,
    count(DISTINCT session) AS unique_sessions,
    count(DISTINCT (session, day)) FILTER (session IS NOT NULL) AS summed_daily_sessions,
    count(DISTINCT session.s) AS distinct_session_ids,
    count(*) FILTER (event_name = 'first_visit') AS new_sessions,
    count(*) FILTER (event_name = 'session_start') - new_sessions AS returning_sessions
FROM shop GROUP BY month_start
