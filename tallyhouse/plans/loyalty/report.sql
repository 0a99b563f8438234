SELECT visits.customer_id, days_visited, spend.total_amount_spent, total_points,
       coalesce(total_items, 0) AS items_before_joining, early.total_amount_spent AS spent_before_joining
FROM (${loyalty/visit_days}) AS visits
LEFT JOIN (${loyalty/total_spend}) AS spend ON visits.customer_id IS NOT DISTINCT FROM spend.customer_id
LEFT JOIN (${loyalty/total_points}) AS earned ON visits.customer_id IS NOT DISTINCT FROM earned.customer_id
LEFT JOIN (${loyalty/spend_before_joining}) AS early ON visits.customer_id = early.customer_id
