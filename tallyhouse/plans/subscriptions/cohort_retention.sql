WITH period AS (
    SELECT *, date_trunc('month', min(valid_from) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           plan_id IN (SELECT plan_id FROM subscription_plans WHERE plan_name = 'churn') AS is_churn
    FROM (${subscriptions/plan_periods_merge})
)
SELECT cohort_month, date_diff('month', cohort_month, month_end)::INTEGER AS months_since, count(*) AS cohort_size,
       count(*) FILTER (is_churn IS NOT TRUE) AS active_customers, active_customers / cohort_size AS retention
FROM (${subscriptions/month_ends}) JOIN period ON month_end >= valid_from AND month_end < coalesce(valid_to, 'infinity')
GROUP BY cohort_month, month_end
