-- The facts whose key is complete and undisputed, with copies counted once.
SELECT *
FROM (SELECT DISTINCT * FROM customer_fiscal_periods)
WHERE customer_id IS NOT NULL AND fiscal_period IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY customer_id, fiscal_period) = 1
