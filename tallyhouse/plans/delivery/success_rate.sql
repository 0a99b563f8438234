SELECT runner_id, count(order_id) AS total_deliveries_assigned,
       count(*) FILTER (cancellation = '') AS successful_deliveries,
       successful_deliveries * 100 // nullif(total_deliveries_assigned, 0) AS successful_delivery_pct
FROM (${delivery/clean_runs})
GROUP BY runner_id
