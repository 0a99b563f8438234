WITH favourite AS (
    SELECT customer_id, product_id, count(*) AS times FROM purchases WHERE product_id IS NOT NULL
    GROUP BY customer_id, product_id
    QUALIFY times = max(times) OVER (PARTITION BY customer_id)
)
SELECT customer_id, product_id, format('{} ({} times)', coalesce(product_name, ''), times) AS most_popular_item
FROM favourite JOIN menu USING (product_id)
