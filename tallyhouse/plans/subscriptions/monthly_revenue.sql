WITH standing AS (
    SELECT month_end, customer_id, plan_id, coalesce(round(price_cents / billing_months), 0)::BIGINT AS rate
    FROM (${subscriptions/month_ends})
    JOIN (${subscriptions/plan_periods_merge}) ON month_end >= valid_from AND month_end < coalesce(valid_to, 'infinity')
    LEFT JOIN (${subscriptions/plan_terms}) USING (plan_id)
),
change AS (
    SELECT *, rate - lag(rate, 1, 0) OVER history AS cents,
           CASE WHEN lag(rate, 1, 0) OVER history = 0 THEN 'new' WHEN rate = 0 THEN 'churned'
                WHEN plan_id > lag(plan_id) OVER history THEN 'up' ELSE 'down' END AS kind
    FROM standing
    WINDOW history AS (PARTITION BY customer_id ORDER BY month_end)
)
SELECT month_end, count(*) FILTER (rate > 0) AS paying_customers, sum(rate)::BIGINT AS revenue_cents,
       sum(if(kind = 'new', cents, 0))::BIGINT AS new_cents, sum(if(kind = 'up', cents, 0))::BIGINT AS upgraded_cents,
       sum(if(kind = 'down', cents, 0))::BIGINT AS downgraded_cents,
       sum(if(kind = 'churned', cents, 0))::BIGINT AS churned_cents
FROM change
GROUP BY month_end
