SELECT pizza_id, place, TRY_CAST(token AS BIGINT) AS topping_id
FROM pizza_recipes, unnest(string_split(toppings, ',')) WITH ORDINALITY AS entry(token, place)
WHERE regexp_full_match(token, ' *[+-]?\d+ *')
