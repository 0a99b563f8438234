WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, product_id, count(*) AS item_count,
           sum(coalesce(price, 0))::BIGINT AS revenue, count(DISTINCT customer_id) AS buyers,
           count(*) FILTER (join_date <= order_date) AS member_items
    FROM purchases JOIN menu USING (product_id) LEFT JOIN (${loyalty/first_join_dates}) USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS revenue_share,
       (rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM monthly
