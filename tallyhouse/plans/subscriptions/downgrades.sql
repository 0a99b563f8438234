WITH step AS (
    SELECT *,
           lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date NULLS FIRST, plan_id NULLS FIRST) AS earlier
    FROM subscriptions
)
SELECT count(DISTINCT customer_id) AS customer_count
FROM step
WHERE plan_id = 1 AND year(start_date) = 2020
  AND earlier IN (SELECT plan_id FROM subscription_plans WHERE plan_name = 'pro monthly')
