SELECT coalesce(format('{}-{} days', edge + 1, edge + 30), '- days') AS days_bins, count(gap) AS customer_count
FROM (SELECT gap, gap - gap % 30 AS edge FROM (${subscriptions/upgrade_gaps}))
GROUP BY edge
ORDER BY edge NULLS FIRST
