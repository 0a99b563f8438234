SELECT (${subscriptions/customer_count}) AS total_customers, churn_count, churn_pct,
       (${subscriptions/annual_upgrades}) AS annual_customers
FROM (${subscriptions/churn_rate})
