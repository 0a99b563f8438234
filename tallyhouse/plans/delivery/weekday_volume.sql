SELECT dayname(order_time::DATE + 2) AS order_day, count(order_id) AS orders_count FROM customer_orders GROUP BY ALL
