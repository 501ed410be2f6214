SELECT
    dataset, run_id, make_timestamp(epoch_us(run_date)) AS run_date, metric, value,
    lag(run_id) OVER runs AS previous_run_id,
    lag(value) OVER runs AS previous_value,
    value - previous_value AS change,
    100 * change / nullif(previous_value, 0) AS change_pct
FROM logged_values WHERE value IS NOT NULL
WINDOW runs AS (PARTITION BY dataset, metric ORDER BY run_date, run_id)
