SELECT runner_id, order_id, distance, duration, microhours / 1000000 AS duration_hrs,
       (units // nullif(microhours, 0) // 500000000000 + 1) // 2 / 100 AS speed
FROM (SELECT *, duration::BIGINT * 1000000 // 60 AS microhours FROM (${delivery/exact_trips}))
ORDER BY runner_id NULLS FIRST
