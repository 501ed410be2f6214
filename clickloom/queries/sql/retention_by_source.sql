SELECT
    source, week_offset,
    count(*) FILTER (cohort_week + 7 * week_offset <= last_day) AS eligible,
    count(*) FILTER (cohort_week + 7 * week_offset IN active_weeks) AS active,
    active / nullif(eligible, 0) AS retention
FROM cohort_users, (SELECT unnest([1, 2, 3, 4]) AS week_offset)
WHERE dataset = 'shop_export' GROUP BY source, week_offset
