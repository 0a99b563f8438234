SELECT churn_count, (churn_count * 200 + customers) // (customers * 2) AS churn_pct
FROM (${subscriptions/trial_churn_counts})
