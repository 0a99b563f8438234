WITH earned AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, points
    FROM (${loyalty/earning_purchases})
    WHERE order_date IS NOT NULL AND join_date IS NOT NULL
),
calendar AS (
    SELECT customer_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM earned GROUP BY customer_id
)
SELECT customer_id, month, count(points) AS item_count, coalesce(sum(points), 0)::BIGINT AS points_earned,
       (sum(points_earned) OVER (PARTITION BY customer_id ORDER BY month))::BIGINT AS balance
FROM calendar LEFT JOIN earned USING (customer_id, month)
GROUP BY customer_id, month
