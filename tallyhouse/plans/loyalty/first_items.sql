WITH opening AS (
    FROM purchases QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST) = 1
)
SELECT customer_id, order_date, product_name FROM opening JOIN menu USING (product_id)
