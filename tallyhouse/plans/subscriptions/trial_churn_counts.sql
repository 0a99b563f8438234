SELECT sum(if(plan_name = 'trial' AND next_name = 'churn', 1, 0))::BIGINT AS churn_count,
       nullif(count(DISTINCT customer_id), 0) AS customers
FROM (${subscriptions/named_events})
