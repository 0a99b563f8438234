WITH winner AS (
    SELECT product_id FROM purchases WHERE product_id IS NOT NULL
    GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
)
SELECT customer_id, product_id, product_name, count(*) AS purchase_count
FROM purchases JOIN winner USING (product_id) JOIN menu USING (product_id)
GROUP BY ALL
