-- The stored states of 2022.
FROM customer_snapshots
SELECT customer_id, performance_category, is_currently_active
WHERE current_fiscal_year = 2022
