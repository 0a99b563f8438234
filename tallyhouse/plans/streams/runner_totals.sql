SELECT runner_id, count(*) AS runs, count(*) FILTER (reason = '') AS delivered,
       coalesce(sum(km) FILTER (reason = ''), 0) AS total_km,
       coalesce(sum(minutes) FILTER (reason = ''), 0)::BIGINT AS total_minutes,
       max(pickup) FILTER (reason = '') AS last_pickup
FROM (SELECT DISTINCT * FROM (${delivery/read_measures}))
GROUP BY ALL
