SELECT customer_id, sum(price)::BIGINT AS total_amount_spent FROM purchases JOIN menu USING (product_id) GROUP BY ALL
