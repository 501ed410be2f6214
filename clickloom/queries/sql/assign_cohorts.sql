SELECT user_key, cohort_date, cohort_week, from_first_touch, len(active_days) AS active_days
FROM cohort_users WHERE dataset = 'shop_export'
