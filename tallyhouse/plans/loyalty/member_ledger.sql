SELECT customer_id, order_date, product_name, price, if(order_date >= join_date, 'Y', 'N') AS member
FROM purchases JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
