SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS pizzas, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (exclusions || extras <> '') AS changed_pizzas
FROM (${delivery/clean_items})
WHERE order_time IS NOT NULL
GROUP BY ALL
