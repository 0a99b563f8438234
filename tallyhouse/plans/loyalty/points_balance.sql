SELECT customer_id, sum(points)::BIGINT AS total_points
FROM (${loyalty/member_purchases})
WHERE order_date <= DATE '2021-01-31'
GROUP BY ALL
