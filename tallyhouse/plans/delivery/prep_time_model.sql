WITH observation AS (
    SELECT pizzas, date_sub('minute', date_trunc('minute', order_time), date_trunc('minute', pickup_time)) AS wait
    FROM (${delivery/order_facts})
    WHERE wait >= 0
)
SELECT count(*) AS observations,
       CASE WHEN min(pizzas) < max(pizzas) THEN regr_slope(wait, pizzas) END AS slope,
       CASE WHEN min(pizzas) < max(pizzas) THEN regr_intercept(wait, pizzas) END AS intercept,
       CASE WHEN min(pizzas) < max(pizzas) AND min(wait) < max(wait) THEN corr(wait, pizzas) END AS correlation
FROM observation
