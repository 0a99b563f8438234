WITH ordered AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS pizzas,
           count(*) FILTER (exclusions || extras <> '') AS changed_pizzas
    FROM (${delivery/clean_items})
    GROUP BY order_id
),
run AS (${delivery/clean_runs_nulls}),
trip AS (
    SELECT DISTINCT ON (order_id) * FROM run WHERE cancellation = ''
    ORDER BY order_id, pickup_time NULLS LAST, runner_id NULLS LAST, distance NULLS LAST, duration NULLS LAST
)
SELECT order_id, customer_id, order_time, coalesce(pizzas, 0) AS pizzas, coalesce(changed_pizzas, 0) AS changed_pizzas,
       CASE WHEN cancellation = '' THEN 'delivered'
            WHEN order_id IN (SELECT order_id FROM run) THEN 'cancelled'
            ELSE 'unassigned' END AS status,
       pickup_time, runner_id, distance, duration
FROM (SELECT order_id FROM ordered UNION SELECT order_id FROM run)
LEFT JOIN ordered USING (order_id)
LEFT JOIN trip USING (order_id)
WHERE order_id IS NOT NULL
