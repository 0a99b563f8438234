SELECT plan_id, plan_name, count(customer_id) AS customer_count,
       (customer_count * 2000 + customers) // (customers * 2) / 10 AS customer_pct
FROM (${subscriptions/year_end_events})
WHERE start_date <> DATE '2020-12-31'
GROUP BY plan_id, plan_name, customers
ORDER BY plan_id
