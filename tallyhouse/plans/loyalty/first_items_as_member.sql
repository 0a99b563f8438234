SELECT customer_id, product_name
FROM (${loyalty/member_purchases})
WHERE order_date >= join_date
QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
