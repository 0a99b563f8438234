-- The days between every trial and every annual start of one customer.
WITH event AS (FROM subscriptions JOIN subscription_plans USING (plan_id))
SELECT annual.start_date - trial.start_date AS gap
FROM event AS trial JOIN event AS annual USING (customer_id)
WHERE trial.plan_name = 'trial' AND annual.plan_name = 'pro annual'
