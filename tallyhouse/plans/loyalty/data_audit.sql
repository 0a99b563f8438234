WITH purchase_check(check_name, bad_rows) AS (
    SELECT 'purchase_without_customer', count(*) FROM purchases WHERE customer_id IS NULL
    UNION ALL SELECT 'purchase_without_date', count(*) FROM purchases WHERE order_date IS NULL
    UNION ALL SELECT 'purchase_off_menu', count(*) FROM purchases ANTI JOIN menu USING (product_id)
    UNION ALL SELECT 'purchase_without_price', count(*) FROM purchases
              WHERE product_id IN (SELECT product_id FROM menu GROUP BY product_id HAVING count(price) = 0)
    UNION ALL SELECT 'purchase_of_repeated_dish', count(*) FROM purchases
              WHERE product_id IN (SELECT product_id FROM menu GROUP BY product_id HAVING count(*) > 1)
),
signup_check(check_name, bad_rows) AS (
    SELECT 'signup_without_customer', count(*) FROM members WHERE customer_id IS NULL
    UNION ALL SELECT 'signup_without_date', count(*) FROM members WHERE join_date IS NULL
    UNION ALL SELECT 'repeated_signup', count(customer_id) - count(DISTINCT customer_id) FROM members
)
SELECT *, (SELECT count(*) FROM purchases) AS checked_rows FROM purchase_check
UNION ALL SELECT *, (SELECT count(*) FROM members) FROM signup_check
UNION ALL SELECT 'repeated_dish', count(product_id) - count(DISTINCT product_id), count(*) FROM menu
