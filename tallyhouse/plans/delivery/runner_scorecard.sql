WITH run AS (SELECT DISTINCT * FROM (${delivery/read_measures})),
registration AS (SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY runner_id),
size AS (SELECT order_id, count(*) AS pizzas FROM customer_orders GROUP BY ALL)
SELECT runner_id, registration_date, count(reason) AS runs, count(*) FILTER (reason = '') AS delivered,
       coalesce(sum(pizzas) FILTER (reason = ''), 0)::BIGINT AS pizzas_carried,
       coalesce(sum(km) FILTER (reason = ''), 0) AS total_km,
       rank() OVER (ORDER BY delivered DESC) AS standing
FROM (SELECT runner_id FROM runners UNION SELECT runner_id FROM run)
LEFT JOIN registration USING (runner_id)
LEFT JOIN run USING (runner_id)
LEFT JOIN size USING (order_id)
WHERE runner_id IS NOT NULL
GROUP BY runner_id, registration_date
