-- The facts as stored.
FROM customer_fiscal_periods
