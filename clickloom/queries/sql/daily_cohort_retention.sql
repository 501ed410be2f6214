SELECT
    cohort_date, (day - cohort_date)::INT AS day_offset,
    count(*) AS cohort_size,
    count(*) FILTER (day IN active_days) AS active,
    active / cohort_size AS retention
FROM cohort_users JOIN shop_days ON day >= cohort_date
WHERE dataset = 'shop_export' GROUP BY cohort_date, day
