SELECT dayname(order_time) AS order_day, count(DISTINCT order_id) AS orders_count FROM customer_orders GROUP BY ALL
