WITH counted AS (
    SELECT sum(if(plan_name = 'churn', 1, 0))::BIGINT AS churn_count,
           nullif(count(DISTINCT customer_id), 0) AS customers
    FROM (${subscriptions/named_events})
)
SELECT churn_count, (churn_count * 2000 + customers) // (customers * 2) / 10 AS churn_pct FROM counted
