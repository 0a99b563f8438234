WITH pickup AS (
    SELECT count(pizza_id) AS pizza_count,
           date_sub('minute', date_trunc('minute', order_time), date_trunc('minute', pickup_time)) AS wait
    FROM (${delivery/delivered_pizzas})
    GROUP BY order_id, order_time, pickup_time
)
SELECT pizza_count, (sum(wait) // count(wait))::BIGINT AS avg_time_to_prepare FROM pickup GROUP BY ALL
