WITH RECURSIVE line AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
),
occurrence(basket, products) AS (
    SELECT basket, [product_id] FROM line
    UNION ALL
    SELECT basket, list_append(products, product_id) AS grown
    FROM occurrence JOIN line USING (basket)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) * 500 >= (SELECT max(basket) FROM line)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM line) AS support
FROM occurrence
WHERE len(products) > 1
GROUP BY products
