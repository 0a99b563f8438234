-- Plan changes with a known plan, each with the name of the customer's next one.
SELECT *, lead(plan_name) OVER (
           PARTITION BY customer_id ORDER BY start_date NULLS FIRST, plan_id, plan_name NULLS FIRST
       ) AS next_name
FROM subscriptions JOIN subscription_plans USING (plan_id)
