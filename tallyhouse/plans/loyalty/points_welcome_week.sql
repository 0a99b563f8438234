SELECT customer_id, sum(points)::BIGINT AS total_points
FROM (${loyalty/member_purchases})
WHERE month(order_date) = 1
GROUP BY ALL
