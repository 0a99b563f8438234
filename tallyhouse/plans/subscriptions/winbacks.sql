WITH period AS (
    SELECT *, (plan_id IN (SELECT plan_id FROM subscription_plans WHERE plan_name = 'churn')) IS TRUE AS is_churn
    FROM (${subscriptions/plan_periods_merge})
),
departure AS (
    SELECT paid.plan_id, gone.valid_from AS left_on, (
               SELECT min(back.valid_from) FROM period AS back
               WHERE back.customer_id = gone.customer_id AND back.valid_from > gone.valid_from AND NOT back.is_churn
           ) - gone.valid_from AS days_away
    FROM period AS paid JOIN period AS gone ON gone.customer_id = paid.customer_id AND gone.valid_from = paid.valid_to
    WHERE gone.is_churn AND NOT paid.is_churn
)
SELECT date_trunc('month', left_on)::DATE AS churn_month, plan_id, count(*) AS departures, count(days_away) AS returned,
       returned / departures AS return_rate, avg(days_away) AS avg_days_away
FROM departure
GROUP BY churn_month, plan_id
