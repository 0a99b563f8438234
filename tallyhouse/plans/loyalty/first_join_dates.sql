SELECT customer_id, min(join_date) AS join_date FROM members WHERE customer_id IS NOT NULL GROUP BY ALL
