SELECT customer_id, count(*) AS total_items, sum(price)::BIGINT AS total_amount_spent
FROM (${loyalty/member_purchases})
WHERE order_date < join_date
GROUP BY ALL
