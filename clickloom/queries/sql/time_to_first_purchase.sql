SELECT
    date_trunc('month', bought)::DATE AS purchase_month,
    count(*) AS buyers,
    count(*) FILTER (bought = touched) AS same_day_buyers,
    avg(bought - touched) AS mean_days,
    median(bought - touched) AS median_days
FROM (
    SELECT
        make_timestamp(min(ts) FILTER (event_name = 'purchase'))::DATE AS bought,
        make_timestamp(coalesce(min(first_touch), min(ts)))::DATE AS touched
    FROM shop WHERE user_key IS NOT NULL GROUP BY user_key
)
WHERE bought >= touched GROUP BY ALL
