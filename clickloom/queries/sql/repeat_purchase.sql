SELECT
    count(*) AS users,
    count(*) FILTER (n >= 1) AS buyers,
    count(*) FILTER (n >= 2) AS repeat_buyers,
    coalesce(sum(n), 0)::BIGINT AS purchases,
    buyers / nullif(users, 0) AS buyer_share,
    repeat_buyers / nullif(buyers, 0) AS repeat_share
FROM (
    SELECT count(DISTINCT [ts]) FILTER (event_name = 'purchase') AS n
    FROM shop WHERE user_key IS NOT NULL GROUP BY user_key
)
