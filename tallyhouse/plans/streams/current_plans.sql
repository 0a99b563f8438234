SELECT customer_id, plan_id, valid_from AS start_date, lag(plan_id) OVER history AS previous_plan_id,
       min(valid_from) OVER history AS first_date
FROM (${subscriptions/plan_periods_merge})
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
QUALIFY is_current
