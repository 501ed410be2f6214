SELECT
    event_name,
    count(*) AS events,
    count(transaction_id) AS filled,
    count(DISTINCT transaction_id) AS distinct_values,
    any_value(transaction_id ORDER BY uses DESC, transaction_id) AS top_value,
    max(uses) AS top_rows,
    distinct_values = 1 AND filled >= 2 AS placeholder
FROM (
    SELECT *, count(transaction_id) OVER (PARTITION BY event_name, transaction_id) AS uses FROM shop
)
GROUP BY event_name
