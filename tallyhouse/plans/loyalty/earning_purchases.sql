-- Every priced purchase of a known customer with its points, where only the first sign-up brings a welcome week.
SELECT *, coalesce(price, 0)::BIGINT
          * if(product_name = 'sushi' OR order_date - join_date BETWEEN 0 AND 6, 20, 10) AS points
FROM purchases JOIN menu USING (product_id) LEFT JOIN (${loyalty/first_join_dates}) USING (customer_id)
WHERE customer_id IS NOT NULL
