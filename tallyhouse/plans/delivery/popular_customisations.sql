SELECT pizza_id, exclusions, extras, count(*) AS pizzas
FROM (${delivery/clean_items})
WHERE pizza_id IS NOT NULL AND exclusions || extras <> ''
GROUP BY pizza_id, exclusions, extras
QUALIFY pizzas * 500 >= sum(pizzas) OVER ()
