SELECT max(pizzas) AS max_pizza_count
FROM (SELECT count(pizza_id) AS pizzas FROM (${delivery/delivered_pizzas}) GROUP BY order_id)
