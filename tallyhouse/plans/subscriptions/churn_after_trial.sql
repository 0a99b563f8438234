SELECT churn_count, churn_count * 100 // customers AS churn_pct FROM (${subscriptions/trial_churn_counts})
