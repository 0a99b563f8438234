WITH step AS (
    SELECT customer_id,
           lead(plan_id) OVER (PARTITION BY customer_id ORDER BY plan_id NULLS FIRST, start_date NULLS FIRST)
           AS to_plan_id
    FROM subscriptions
    QUALIFY year(start_date) <= 2020
        AND plan_id IN (SELECT plan_id FROM subscription_plans WHERE plan_name = 'pro monthly')
)
SELECT to_plan_id, count(DISTINCT customer_id) AS customer_count
FROM (SELECT plan_id AS to_plan_id FROM subscription_plans WHERE plan_id IS NOT NULL) LEFT JOIN step USING (to_plan_id)
GROUP BY ALL
