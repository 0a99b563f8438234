SELECT topping_name AS most_common_exclusion, times AS times_excluded
FROM (${delivery/top_tokens})
WHERE kind = 'exclusions'
