WITH pickup AS (
    SELECT DISTINCT order_id, runner_id, order_time, pickup_time,
           date_sub('minute', date_trunc('minute', order_time), date_trunc('minute', pickup_time)) AS wait
    FROM (${delivery/delivered_pizzas})
)
SELECT runner_id, (sum(wait) // count(wait))::BIGINT AS avg_time_to_arrive FROM pickup GROUP BY ALL
