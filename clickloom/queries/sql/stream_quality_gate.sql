SELECT
    make_timestamp(epoch_us(created_at))::DATE AS event_date,
    count(*) AS total_events,
    count(*) - count(id) AS null_id,
    count(*) - count(nullif(session_id, '')) AS null_session,
    count(*) - count(user_id) AS null_user,
    count(DISTINCT id) AS distinct_ids,
    (total_events - distinct_ids) / total_events AS dup_id_rate
FROM flat_events GROUP BY event_date
