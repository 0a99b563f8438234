SELECT last_day(unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH)))
       AS month_end
FROM (${subscriptions/plan_periods_merge})
