SELECT format('{}-{} days', if(edge = 30, 0, edge - 29), edge) AS days_bins, count(*) AS customer_count,
       (sum(gap) // count(*))::BIGINT AS avg_days
FROM (SELECT gap, greatest(ceil(gap / 30), 1)::BIGINT * 30 AS edge FROM (${subscriptions/upgrade_gaps}) WHERE gap >= 0)
GROUP BY edge
ORDER BY edge
