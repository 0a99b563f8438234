WITH pizza AS (
    FROM (${delivery/clean_items})
    WHERE order_id IN (SELECT order_id FROM (${delivery/clean_runs}) WHERE cancellation = '')
),
listed AS (SELECT DISTINCT list, topping_id FROM (${delivery/change_entries})),
standard AS (FROM pizza JOIN (SELECT DISTINCT pizza_id, topping_id FROM (${delivery/recipe_entries})) USING (pizza_id)),
excluded AS (FROM standard JOIN listed USING (topping_id) WHERE list = exclusions),
extra AS (FROM pizza JOIN listed ON list = extras),
counted AS (
    SELECT DISTINCT topping_id,
           (SELECT count(*) FROM standard WHERE standard.topping_id = known.topping_id) AS in_recipe,
           (SELECT count(*) FROM excluded WHERE excluded.topping_id = known.topping_id) AS left_out,
           (SELECT count(*) FROM extra WHERE extra.topping_id = known.topping_id) AS added
    FROM pizza_toppings AS known
    WHERE topping_id IS NOT NULL
)
SELECT *, in_recipe - left_out + added AS portions FROM counted
