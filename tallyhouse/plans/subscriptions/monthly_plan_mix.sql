WITH period AS (${subscriptions/plan_periods_merge}),
calendar AS (${subscriptions/month_ends}),
standing AS (
    SELECT month_end, plan_id AS now, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY month_end) AS earlier
    FROM calendar JOIN period ON month_end >= valid_from AND month_end < coalesce(valid_to, 'infinity')
)
SELECT month_end, plan_id, count(*) FILTER (now = plan_id) AS customers,
       count(*) FILTER (now = plan_id AND earlier IS DISTINCT FROM plan_id) AS gained,
       count(*) FILTER (earlier = plan_id AND now <> plan_id) AS lost
FROM (SELECT *, unnest((SELECT list(DISTINCT plan_id) FROM period)) AS plan_id FROM standing)
GROUP BY ALL
