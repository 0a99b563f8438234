WITH period AS (
    SELECT customer_id, start_date AS valid_from,
           lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS valid_to, max(plan_id) AS plan_id
    FROM subscriptions SEMI JOIN subscription_plans USING (plan_id)
    WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY customer_id, start_date
)
SELECT *, valid_to IS NULL AS is_current FROM period
