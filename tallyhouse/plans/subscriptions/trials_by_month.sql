SELECT month(start_date)::INTEGER AS month, count(customer_id) AS count_trial_plan
FROM (${subscriptions/named_events})
WHERE plan_name = 'trial'
GROUP BY ALL
