SELECT DISTINCT order_id, order_time, runner_id, pickup_time,
       date_sub('minute', date_trunc('minute', order_time), date_trunc('minute', pickup_time))::INTEGER AS wait_minutes
FROM customer_orders JOIN (${delivery/clean_runs_nulls}) USING (order_id)
WHERE cancellation = '' AND pickup_time BETWEEN order_time AND order_time + INTERVAL 2 HOUR
