WITH run AS (${delivery/read_measures}),
item_check(check_name, bad_rows) AS (
    SELECT 'unknown_pizza', count(*) FROM customer_orders ANTI JOIN pizza_names USING (pizza_id)
    UNION ALL SELECT 'pizza_without_run', count(*) FROM customer_orders ANTI JOIN run USING (order_id)
),
run_check(check_name, bad_rows) AS (
    SELECT 'run_without_pizza', count(*) FROM run ANTI JOIN customer_orders USING (order_id)
    UNION ALL SELECT 'unknown_runner', count(*) FROM run ANTI JOIN runners USING (runner_id)
    UNION ALL SELECT 'repeated_order', count(order_id) - count(DISTINCT order_id) FROM run
    UNION ALL SELECT 'unreadable_pickup_time', count(*) FROM run WHERE pickup IS NULL AND NOT no_pickup
    UNION ALL SELECT 'unreadable_distance', count(*) FROM run WHERE km IS NULL AND NOT no_km
    UNION ALL SELECT 'unreadable_duration', count(*) FROM run WHERE minutes IS NULL AND NOT no_minutes
)
SELECT *, (SELECT count(*) FROM customer_orders) AS checked_rows FROM item_check
UNION ALL
SELECT *, (SELECT count(*) FROM run) FROM run_check
