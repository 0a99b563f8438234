WITH around_joining AS (
    SELECT customer_id, join_date, order_date, price,
           order_date - join_date BETWEEN -90 AND -1 AS is_before, order_date - join_date BETWEEN 0 AND 89 AS is_after
    FROM (${loyalty/first_join_dates}) LEFT JOIN purchases USING (customer_id) LEFT JOIN menu USING (product_id)
    WHERE join_date IS NOT NULL
)
SELECT date_trunc('month', join_date)::DATE AS join_month,
       count(DISTINCT customer_id) AS member_count,
       count(DISTINCT (customer_id, order_date)) FILTER (is_before) AS visits_before,
       count(DISTINCT (customer_id, order_date)) FILTER (is_after) AS visits_after,
       coalesce(sum(price) FILTER (is_before), 0)::BIGINT AS spend_before,
       coalesce(sum(price) FILTER (is_after), 0)::BIGINT AS spend_after
FROM around_joining
GROUP BY ALL
