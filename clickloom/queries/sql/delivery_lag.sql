SELECT DISTINCT
    dataset,
    (day - make_timestamp(ts)::DATE)::INT AS lag_days,
    count(*) OVER (PARTITION BY dataset, lag_days) AS events,
    cume_dist() OVER (PARTITION BY dataset ORDER BY lag_days) AS arrived_share
FROM export_rows WHERE ts IS NOT NULL
