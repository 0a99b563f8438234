-- Each customer's last event up to the end of 2020, beside the number of customers ever.
SELECT DISTINCT ON (customer_id) *, nullif((${subscriptions/customer_count}), 0) AS customers
FROM subscriptions JOIN subscription_plans USING (plan_id)
WHERE start_date <= DATE '2020-12-31'
ORDER BY customer_id, start_date DESC, plan_id DESC, plan_name DESC NULLS LAST
