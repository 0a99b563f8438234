SELECT max(duration) - min(duration) AS difference_delivery_time FROM (${delivery/clean_runs}) WHERE cancellation = ''
