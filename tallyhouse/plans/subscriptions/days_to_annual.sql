SELECT (sum(gap) // count(gap))::BIGINT AS avg_annual_upgrade_days FROM (${subscriptions/upgrade_gaps})
