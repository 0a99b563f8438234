-- Counts, day by day, the Fridays after 1 January.
WITH numbered AS (
    SELECT runner_id, list_filter(
        range(dayofyear(registration_date) - 1), lambda back: dayname(registration_date - back::INTEGER) = 'Friday'
    ) AS fridays
    FROM runners
)
SELECT (len(fridays) + 1)::INTEGER AS signup_week, count(runner_id) AS runners_count FROM numbered GROUP BY ALL
