SELECT *, if(member = 'Y', 1 + count(*) FILTER (member = 'Y') OVER earlier_days, NULL) AS ranking
FROM (${loyalty/member_ledger})
WINDOW earlier_days AS (
    PARTITION BY customer_id ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
