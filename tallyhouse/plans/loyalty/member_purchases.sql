-- Every pair of a priced purchase and a sign-up of its buyer, with the points that the pair earns.
SELECT *, price::BIGINT * if(product_name = 'sushi' OR order_date - join_date BETWEEN 0 AND 6, 20, 10) AS points
FROM purchases JOIN menu USING (product_id) JOIN members USING (customer_id)
