SELECT order_time::DATE AS order_date, count(*) AS order_count, sum(pizzas)::BIGINT AS pizzas,
       count(*) FILTER (status = 'delivered') AS delivered_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (status = 'unassigned') AS open_orders
FROM (${delivery/order_facts})
WHERE order_time IS NOT NULL
GROUP BY ALL
