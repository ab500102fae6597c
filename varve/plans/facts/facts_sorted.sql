-- The facts in key order.
FROM customer_fiscal_periods
ORDER BY customer_id NULLS LAST, fiscal_period NULLS LAST
