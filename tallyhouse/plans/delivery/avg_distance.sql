SELECT customer_id, (sum(units) // count(units) // 500000000000000000 + 1) // 2 / 100 AS avg_distance_travelled
FROM customer_orders JOIN (${delivery/exact_trips}) USING (order_id)
GROUP BY ALL
