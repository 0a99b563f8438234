SELECT order_id, runner_id, if(no_pickup, TIMESTAMP '1900-01-01', pickup) AS pickup_time, if(no_km, 0, km) AS distance,
       if(no_minutes, 0, minutes) AS duration, reason AS cancellation
FROM (${delivery/read_measures})
