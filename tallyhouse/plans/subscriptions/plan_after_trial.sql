WITH counted AS (
    SELECT next_name, count(*) AS trials, nullif((${subscriptions/customer_count}), 0) AS customers
    FROM (${subscriptions/named_events})
    WHERE plan_name = 'trial' AND next_name IS NOT NULL
    GROUP BY next_name
)
SELECT next_name AS nxt_plan, trials AS nxt_plan_count,
       (trials * 2000 + customers) // (customers * 2) / 10 AS nxt_plan_pct
FROM counted
