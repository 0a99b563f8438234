SELECT (floor((registration_date - DATE '2021-01-01') / 7) + 1)::INTEGER AS signup_week,
       count(runner_id) AS runners_count
FROM runners
GROUP BY ALL
