SELECT plan_id, plan_name, count(customer_id) AS count_event
FROM (${subscriptions/named_events})
WHERE year(start_date) > 2020
GROUP BY ALL
ORDER BY plan_id
