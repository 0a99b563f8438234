WITH placed AS (FROM subscriptions WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
finding(check_name, bad_rows) AS (
    SELECT 'change_without_customer', count(*) FROM subscriptions WHERE customer_id IS NULL
    UNION ALL SELECT 'change_without_date', count(*) FROM subscriptions WHERE start_date IS NULL
    UNION ALL SELECT 'unknown_plan', count(*) FROM subscriptions ANTI JOIN subscription_plans USING (plan_id)
    UNION ALL SELECT 'repeated_change', count(*) - count(DISTINCT (customer_id, start_date, plan_id)) FROM placed
    UNION ALL SELECT 'conflicting_change', count(*) - count(DISTINCT (customer_id, start_date))
              FROM (SELECT DISTINCT * FROM placed)
)
SELECT *, (SELECT count(*) FROM subscriptions) AS checked_rows FROM finding
