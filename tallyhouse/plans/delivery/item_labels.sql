WITH topping AS (SELECT topping_id, min(topping_name) AS name FROM pizza_toppings GROUP BY ALL),
pizza AS (SELECT pizza_id, min(pizza_name) AS name FROM pizza_names GROUP BY ALL),
spelled AS (
    SELECT kind, list, string_agg(name, ', ' ORDER BY place) AS names
    FROM (${delivery/change_entries}) JOIN topping USING (topping_id)
    GROUP BY ALL
)
SELECT order_id, customer_id, pizza_id, order_time,
       pizza.name || concat(' - Exclude ' || left_out.names, ' - Extra ' || added.names) AS order_item
FROM (${delivery/clean_items})
LEFT JOIN pizza USING (pizza_id)
LEFT JOIN spelled AS left_out ON left_out.kind = 'exclusions' AND left_out.list = exclusions
LEFT JOIN spelled AS added ON added.kind = 'extras' AND added.list = extras
