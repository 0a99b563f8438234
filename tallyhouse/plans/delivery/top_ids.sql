WITH winner AS (
    SELECT kind, topping_id, sum(pizzas)::BIGINT AS times FROM (${delivery/change_entries}) WHERE topping_id IS NOT NULL
    GROUP BY kind, topping_id
    QUALIFY times = max(times) OVER (PARTITION BY kind)
)
SELECT kind, topping_name, times FROM winner JOIN pizza_toppings USING (topping_id)
