SELECT hour(order_time)::INTEGER AS order_hour, count(order_id) AS orders_count FROM customer_orders GROUP BY ALL
