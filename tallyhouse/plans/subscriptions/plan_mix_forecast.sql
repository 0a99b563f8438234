WITH RECURSIVE period AS (FROM (${subscriptions/plan_periods_merge}) WHERE valid_from <= DATE '2020-12-31'),
calendar AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(valid_from)), DATE '2020-12-01', INTERVAL 1 MONTH)))
           AS month_end
    FROM period
),
standing AS (
    SELECT month_end, plan_id, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY month_end) AS next_plan_id
    FROM calendar JOIN period ON month_end >= valid_from AND month_end < coalesce(valid_to, 'infinity')
),
observed AS (
    SELECT plan_id, next_plan_id, count(*) / sum(count(*)) OVER (PARTITION BY plan_id) AS rate
    FROM standing WHERE next_plan_id IS NOT NULL
    GROUP BY plan_id, next_plan_id
),
flow AS (
    FROM observed
    UNION ALL
    SELECT DISTINCT plan_id, plan_id, if(plan_id IN (SELECT plan_id FROM observed), 0, 1) FROM period
),
forecast(months_ahead, plan_id, expected_customers) AS (
    SELECT 0, plan_id, (count(*) FILTER (is_current OR valid_to > DATE '2020-12-31'))::DOUBLE
    FROM period GROUP BY plan_id
    UNION ALL
    SELECT months_ahead + 1, next_plan_id, sum(expected_customers * rate)
    FROM forecast JOIN flow USING (plan_id)
    WHERE months_ahead < 12
    GROUP BY months_ahead, next_plan_id
)
FROM forecast WHERE months_ahead > 0
