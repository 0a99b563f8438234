WITH dated AS (SELECT order_date AS day FROM purchases),
today AS (${latest_day}),
so_far AS (FROM purchases WHERE order_date <= (FROM today))
SELECT customer_id, last_visit, visits, avg_gap_days, ((FROM today) - last_visit)::INTEGER AS days_away,
       (customer_id IN (SELECT customer_id FROM members)) IS TRUE AS is_member
FROM (WITH purchases AS (FROM so_far) FROM (${loyalty/visit_patterns}))
WHERE visits >= 5 AND days_away > longest_gap_days AND days_away > round(3 * avg_gap_days, 9)
