WITH visit AS (
    SELECT customer_id, order_date, order_date - lag(order_date) OVER history AS gap,
           order_date - (row_number() OVER history)::INTEGER AS streak
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, streak) AS streak_days,
           count(*) OVER (PARTITION BY customer_id, isodow(order_date)) AS weekday_visits
    FROM visit
)
SELECT customer_id, min(order_date) AS first_visit, max(order_date) AS last_visit, count(*) AS visits,
       avg(gap) AS avg_gap_days, max(gap)::INTEGER AS longest_gap_days, max(streak_days)::INTEGER AS longest_streak,
       first(dayname(order_date) ORDER BY weekday_visits DESC, isodow(order_date)) AS usual_weekday
FROM sized
GROUP BY ALL
