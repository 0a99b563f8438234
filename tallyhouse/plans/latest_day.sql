-- The last day of the relation "dated": the first after which a long silence, at most 5% of the rows and no day of
-- business follow. Such a day has over a tenth of the rows of the median row's day, and is no lone row after a silence.
WITH daily AS (SELECT day, count(*) AS copies FROM dated WHERE day IS NOT NULL GROUP BY day),
usual AS (SELECT quantile_disc(copies, 0.5) FROM dated JOIN daily USING (day)),
business AS (
    SELECT day FROM daily
    QUALIFY 10 * copies > (FROM usual) AND (copies > 1 OR day - lag(day) OVER (ORDER BY day) <= 31)
)
SELECT day FROM daily
QUALIFY coalesce(lead(day) OVER (ORDER BY day) - day > 31, true)
        AND 100 * sum(copies) OVER (ORDER BY day) >= 95 * sum(copies) OVER ()
        AND coalesce(day >= (SELECT max(day) FROM business), true)
ORDER BY day LIMIT 1
