SELECT order_id, runner_id, pickup AS pickup_time, km AS distance, minutes AS duration, reason AS cancellation
FROM (${delivery/read_measures})
