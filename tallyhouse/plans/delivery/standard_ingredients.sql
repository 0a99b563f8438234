SELECT pizza_id, pizza_name, string_agg(topping_name, ', ' ORDER BY place, topping_name) AS standard_ingredients
FROM (${delivery/recipe_entries}) JOIN pizza_toppings USING (topping_id) JOIN pizza_names USING (pizza_id)
GROUP BY ALL
