WITH period AS (${subscriptions/plan_periods_merge}),
move AS (
    SELECT earlier.customer_id, earlier.plan_id AS from_plan_id, later.plan_id AS to_plan_id,
           earlier.valid_to - earlier.valid_from AS stay
    FROM period AS earlier
    JOIN period AS later ON later.customer_id = earlier.customer_id AND later.valid_from = earlier.valid_to
)
SELECT from_plan_id, to_plan_id, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       moves / sum(moves) OVER (PARTITION BY from_plan_id) AS share, avg(stay) AS avg_days, median(stay) AS median_days
FROM move
GROUP BY from_plan_id, to_plan_id
