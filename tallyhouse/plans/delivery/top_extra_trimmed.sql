SELECT topping_name AS most_used_extra, times AS times_used_as_extra
FROM (${delivery/top_ids})
WHERE kind = 'extras'
