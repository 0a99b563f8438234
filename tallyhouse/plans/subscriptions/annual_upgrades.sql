SELECT count(DISTINCT customer_id) FILTER (plan_name = 'pro annual' AND year(start_date) = 2020) AS customer_count
FROM (${subscriptions/named_events})
