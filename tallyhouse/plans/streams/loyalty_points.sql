SELECT customer_id, count(*) AS item_count, sum(points)::BIGINT AS total_points, max(order_date) AS last_order_date
FROM (${loyalty/earning_purchases})
GROUP BY ALL
