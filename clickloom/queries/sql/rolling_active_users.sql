SELECT
    as_of,
    count(DISTINCT user_key) FILTER (day = as_of) AS dau,
    count(DISTINCT user_key) FILTER (day > as_of - 7) AS wau,
    count(DISTINCT user_key) AS mau,
    count(user_key) / least(30, row_number() OVER (ORDER BY as_of)) AS mean_dau,
    wau / nullif(mau, 0) AS wau_mau,
    mean_dau / nullif(mau, 0) AS dau_mau
FROM (SELECT day AS as_of FROM shop_days)
LEFT JOIN (SELECT DISTINCT user_key, day FROM shop) ON day BETWEEN as_of - 29 AND as_of
GROUP BY as_of
