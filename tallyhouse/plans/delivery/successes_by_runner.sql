SELECT runner_id, count(*) FILTER (cancellation = '') AS successful_orders_count
FROM (${delivery/clean_runs})
GROUP BY ALL
