SELECT count(*) AS count_pizza_delivered FROM (${delivery/delivered_pizzas}) WHERE '' NOT IN (exclusions, extras)
