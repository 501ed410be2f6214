WITH weeks AS (
    SELECT
        date_trunc('week', day)::DATE AS week_start,
        count(dataset) AS events,
        count(DISTINCT day) < 7 AS is_partial
    FROM shop_days LEFT JOIN shop USING (day) GROUP BY ALL
)
SELECT
    *,
    100 * events / nullif(lag(events) OVER (ORDER BY week_start), 0) - 100 AS vs_previous_pct,
    100 * events / nullif((SELECT arg_min(events, week_start) FROM weeks WHERE NOT is_partial), 0)
        - 100 AS vs_first_full_pct
FROM weeks
