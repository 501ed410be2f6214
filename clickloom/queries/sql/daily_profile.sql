WITH days AS (
    SELECT
        day,
        unnest(['active_users', 'sessions']) AS metric,
        unnest([count(DISTINCT user_key), count(DISTINCT session)]) AS n
    FROM shop_days LEFT JOIN shop USING (day) GROUP BY day
)
SELECT
    metric,
    min(n) AS min_value, first(day ORDER BY n, day) AS min_date,
    isodow(min_date)::INT AS min_weekday,
    max(n) AS max_value, first(day ORDER BY n DESC, day) AS max_date,
    isodow(max_date)::INT AS max_weekday,
    avg(n) FILTER (isodow(day) <= 5) AS weekday_mean,
    avg(n) FILTER (isodow(day) > 5) AS weekend_mean
FROM days GROUP BY metric
