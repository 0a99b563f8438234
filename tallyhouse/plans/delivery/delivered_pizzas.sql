-- Every pair of a pizza and a delivered run of its order.
FROM (${delivery/clean_items}) JOIN (${delivery/clean_runs}) USING (order_id) WHERE cancellation = ''
