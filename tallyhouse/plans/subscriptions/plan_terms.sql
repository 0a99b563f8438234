-- The one price and billing period of each paid plan.
SELECT plan_id, price_cents::BIGINT AS price_cents, billing_months::BIGINT AS billing_months
FROM plan_prices
WHERE price_cents > 0 AND billing_months > 0
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY price_cents DESC, billing_months) = 1
