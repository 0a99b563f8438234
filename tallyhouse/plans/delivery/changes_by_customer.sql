SELECT customer_id, count(*) FILTER (exclusions || extras = '') AS count_no_change,
       count(*) - count_no_change AS count_atleast_1_change
FROM (${delivery/delivered_pizzas})
GROUP BY customer_id
