WITH dated AS (
    SELECT strftime(make_timestamp(epoch_us(created_at)), '%Y-%m') AS month, event_type
    FROM flat_events WHERE created_at IS NOT NULL
),
runs AS (
    SELECT
        run_id, event_type, count(*) AS events,
        count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
    FROM dated JOIN (SELECT DISTINCT month AS run_id FROM dated) ON month <= run_id
    GROUP BY run_id, event_type
)
SELECT 'history' AS location, * FROM runs
UNION ALL
SELECT 'latest', * FROM runs WHERE run_id = (SELECT max(run_id) FROM runs)
