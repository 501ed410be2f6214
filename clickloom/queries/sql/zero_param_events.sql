SELECT
    dataset, event_name,
    count(*) AS events,
    count(*) FILTER (coalesce(len(event_params), 0) = 0) AS zero_params,
    zero_params / events AS share
FROM export_rows GROUP BY dataset, event_name
