WITH change AS (
    FROM (${subscriptions/plan_periods_merge})
    QUALIFY plan_id IS DISTINCT FROM lag(plan_id) OVER (PARTITION BY customer_id ORDER BY valid_from)
),
period AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY customer_id ORDER BY valid_from) AS ends FROM change
),
due AS (
    SELECT *, (valid_from + to_months(months::INTEGER))::DATE AS payment_date
    FROM (SELECT *, unnest(generate_series(0, date_diff('month', valid_from, DATE '2022-06-30'))) AS months FROM period)
    JOIN (${subscriptions/plan_terms}) USING (plan_id)
    WHERE months % billing_months = 0
)
SELECT customer_id, payment_date, plan_id, price_cents AS amount_cents,
       row_number() OVER (PARTITION BY customer_id ORDER BY payment_date)::INTEGER AS payment_no, months > 0 AS is_renewal
FROM due
WHERE payment_date < ends AND payment_date <= DATE '2022-06-30'
