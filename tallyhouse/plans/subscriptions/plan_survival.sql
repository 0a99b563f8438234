WITH dated AS (
    SELECT start_date AS day FROM subscriptions SEMI JOIN subscription_plans USING (plan_id)
    WHERE customer_id IS NOT NULL
),
period AS (
    SELECT plan_id, coalesce(valid_to > today, true) AS is_current,
           (least(valid_to, today) - valid_from)::INTEGER AS days
    FROM (SELECT *, (${latest_day}) AS today FROM (${subscriptions/plan_periods_merge}))
    WHERE valid_from <= today
),
step AS (
    SELECT DISTINCT plan_id, days, count(*) OVER (PARTITION BY plan_id ORDER BY days DESC) AS at_risk,
           count(*) FILTER (NOT is_current) OVER (PARTITION BY plan_id, days) AS ended
    FROM period
)
SELECT *, product((at_risk - ended) / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS survival
FROM step
WHERE ended > 0
