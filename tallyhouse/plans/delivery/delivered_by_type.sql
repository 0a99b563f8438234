SELECT pizza_name, count(*) AS delivered_count
FROM (${delivery/delivered_pizzas}) JOIN pizza_names USING (pizza_id)
GROUP BY ALL
