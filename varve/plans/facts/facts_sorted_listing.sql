-- The facts in key order, with their rank.
SELECT rank() OVER (ORDER BY customer_id NULLS LAST, fiscal_period NULLS LAST) AS sort_rank, *
FROM customer_fiscal_periods
ORDER BY sort_rank
